"""Text of HTML pages as a reader sees it.

A tree builder follows the parser's events with a stack of open elements. It
closes elements whose end tags are implied and hides what a browser does not
show. Every table cell lays out its own text, so a finished table has aligned
columns; all else flows into the text around it, with line breaks at blocks, an
empty line between paragraphs, and marked, indented list items.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonflow.llm.tables import read_table

SPACE = re.compile(r"[ \t\n\r\f]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas svg".split())
#: Blocks set apart by an empty line, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure article section".split())
LINES = frozenset(
    "address aside body caption center dd details dialog div dt fieldset figcaption footer form header hr html legend li "
    "main menu nav optgroup option summary tbody td tfoot th thead tr".split()
)
#: What a start tag closes if it is still open, and the elements at which the search for it stops.
CELL, ROW, GROUP = {"td", "th"}, {"td", "th", "tr"}, {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", *CELL}),
    "dt": ({"dt", "dd"}, {"dl", *CELL}),
    "dd": ({"dt", "dd"}, {"dl", *CELL}),
    "option": ({"option"}, {"select"}),
    "td": (CELL, {"table"}),
    "th": (CELL, {"table"}),
    "tr": (ROW, {"table"}),
} | dict.fromkeys(("tbody", "thead", "tfoot"), (GROUP, {"table"}))
#: Lists nested deeper are not indented further.
DEEPEST = 8
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

#: Padding makes a table at most about so many times as long as its text.
PADDED = 8


class Flow:
    """Text laid out line by line; white space collapses as in a browser."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent = 0, False, ""

    def new_lines(self, count: int) -> None:
        self.breaks, self.space = max(self.breaks, count), False

    def add(self, text: str) -> None:
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        if self.breaks or not self.parts:
            self.parts.append(self.indent)
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def words(self, data: str) -> None:
        text = SPACE.sub(" ", data)
        if text[:1] == " ":
            self.space = not self.breaks and bool(self.parts)
        if text.strip(" "):
            self.add(text.strip(" ").replace("\xa0", " "))
            self.space = text[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[tuple[str, int]]]) -> str:
    """The rows of a table as text; a cell is its text and the number of columns it spans.

    A column is as wide as its widest line. Where that would make the table many
    times longer than its text, the widest columns are not padded.
    """
    placed, widths = [], {}
    for row in rows:
        at, cells = 0, []
        for text, span in row:
            lines = text.split("\n")
            cells.append((at, at + span, lines))
            if span == 1:
                widths[at] = max(widths.get(at, 0), *map(len, lines))
            at += span
        placed.append(cells)
    heights = [max(len(lines) for *_, lines in cells) for cells in placed]
    room = PADDED * sum(len(text) + 1 for row in rows for text, _ in row)
    total = sum(widths.values())
    for column in sorted(widths, key=widths.get, reverse=True):
        if sum(heights) * total <= room:
            break
        total -= widths[column]
        widths[column] = 0
    shown = []
    for cells, height in zip(placed, heights, strict=True):
        across = [[widths[c] for c in range(low, high) if c in widths] for low, high, _ in cells]
        spaces = [sum(columns) + 2 * max(0, len(columns) - 1) * any(columns) for columns in across]
        for k in range(height):
            line = [(lines[k] if k < len(lines) else "", space) for (*_, lines), space in zip(cells, spaces, strict=True)]
            shown.append("  ".join(text.ljust(space) for text, space in line if text or space).rstrip())
    return "\n".join(shown)


def _span(given: str | None) -> int:
    """The columns of a cell; browsers read 1000 at most, and anything odd as one."""
    digits = re.match(r"\s*([0-9]{1,9})", given or "")
    return min(1000, max(1, int(digits[1]))) if digits else 1


class PageText(HTMLParser):
    """Builds the tree of open elements and writes the visible text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.count: dict[str, int] = {}
        self.hidden = 0
        self.flows = [Flow()]
        self.tables: list[list[list[tuple[str, int]]]] = []
        self.spans: list[int] = []
        self.lists: list[int | None] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if ...]>`` are comments to a browser."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self._imply_end(*CLOSES[tag])
        elif tag in SPACED or tag in LINES:
            self._imply_end({"p"}, {"table", *CELL})
        if tag == "br" and not self.hidden:
            self.flows[-1].new_lines(min(2, self.flows[-1].breaks + 1))
        given = dict(attrs)
        if tag in VOID:
            if tag == "hr" and not self.hidden:
                self.flows[-1].new_lines(1)
            return
        unseen = tag in HIDDEN or "hidden" in given or bool(INVISIBLE.search(given.get("style") or ""))
        self.open.append((tag, unseen))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.hidden += unseen
        if not self.hidden:
            self._begin(tag, given)

    def _begin(self, tag: str, given: dict[str, str | None]) -> None:
        flow = self.flows[-1]
        if tag == "table":
            flow.new_lines(2)
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELL and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
            self.spans.append(_span(given.get("colspan")))
        elif tag in ("ul", "ol", "menu"):
            flow.new_lines(1 if self.lists else 2)
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            flow.new_lines(1)
            flow.indent = "  " * min(DEEPEST, max(0, len(self.lists) - 1))
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                flow.add(f"{self.lists[-1]}.")
            else:
                flow.add("-")
            flow.space = True
            flow.indent += "  "
        elif tag in SPACED or tag in LINES:
            flow.new_lines(2 if tag in SPACED else 1)

    def _finish(self, tag: str) -> None:
        if tag in CELL and self.tables and len(self.flows) > 1:
            self.tables[-1][-1].append((self.flows.pop().text(), self.spans.pop()))
        elif tag == "table" and self.tables:
            rows = [row for row in self.tables.pop() if row]
            if any(text for row in rows for text, _ in row):
                self.flows[-1].add(aligned(rows))
            self.flows[-1].new_lines(2)
        elif tag in ("ul", "ol", "menu"):
            if self.lists:
                self.lists.pop()
            self.flows[-1].indent = "  " * min(DEEPEST, len(self.lists))
            self.flows[-1].new_lines(1 if self.lists else 2)
        elif tag in SPACED or tag in LINES:
            self.flows[-1].new_lines(2 if tag in SPACED else 1)

    def _pop(self) -> str:
        tag, unseen = self.open.pop()
        self.count[tag] -= 1
        if not self.hidden:
            self._finish(tag)
        self.hidden -= unseen
        return tag

    def _imply_end(self, tags: set[str], within: set[str]) -> None:
        if not any(self.count.get(tag) for tag in tags):
            return
        found = None
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                found = depth
            elif self.open[depth][0] in within:
                break
        while found is not None and len(self.open) > found:
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        if not self.count.get(tag):
            return
        for open_tag, _ in reversed(self.open):
            if open_tag == tag:
                break
            if open_tag in CELL and tag not in GROUP and tag != "table":
                return  # an end tag inside a cell closes nothing outside
        while self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        flow = self.flows[-1]
        if self.count.get("pre"):  # laid out by its author
            flow.add(data.removeprefix("\n") if flow.breaks else data)
        else:
            flow.words(data)


def visible_text(html: str) -> str:
    page = PageText()
    page.feed(html)
    page.close()
    while page.open:
        page._pop()
    return page.flows[0].text()


@F.pandas_udf(T.StringType())
def _visible_text(pages: pd.Series) -> pd.Series:
    return pages.map(visible_text)


def page_text(html: Column | str) -> Column:
    """The visible text of a page; a null or empty one has an empty text."""
    return _visible_text(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, url and visible text of every page."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
