import pytest

from seasonflow.llm.html_text import page_text, visible_text

CASES = [
    ("<p>One <b>two</b>,three<br>four<p>Five &amp; six", "One two,three\nfour\n\nFive & six"),
    ("<title>t</title><script>var t='</p>';</script><style>p{}</style>a<!-- b --> c", "a c"),
    ("<div hidden>x<p>y</div><i style='DISPLAY : none'>z</i>shown", "shown"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>d", "- a\n- b\n  1. x\n  2. y\n- c\n\nd"),
    ("<table><tr><th>Name<th>Qty<tr><td>Pears and<br>plums<td>12</table>", "Name       Qty\nPears and  12\nplums"),
    ("<table><tr><td>a</b></td><td><table><tr><td>in</table></td></table>", "a  in"),
    ("<table><tr><td colspan=2>both<td>c<tr><td>one<td>two<td>d<tr><td colspan=x>e</table>", "both      c\none  two  d\ne"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("<dl><dt>t<dd>d<dt>u</dl>", "t\nd\nu"),
    ("a</p></td></div>b", "ab"),
    ("<td>stray", "stray"),
    ("<![if x]>z<", "z<"),
    ("", ""),
]


@pytest.mark.parametrize(("html", "text"), CASES)
def test_layout(html, text):
    assert visible_text(html).strip() == text


def test_deep_and_broken_pages_end():
    for html in ("<div>" * 50_000, "<ul>" * 20_000 + "x", "<li>" * 20_000, "<p><span>" * 20_000, "<table><tr><td>" * 200 + "x"):
        visible_text(html)


def test_column(spark):
    rows = spark.createDataFrame([(1, "<p>a"), (2, None), (3, "")], "page_id long, html string")
    assert [r[0] for r in rows.orderBy("page_id").select(page_text("html")).collect()] == ["a", "", ""]


def test_text_stays_in_proportion_to_the_page():
    cells = "".join(f"<tr><td>{i}<td>b" for i in range(400))
    wide = "<table><tr><td>" + "long " * 8000 + "<td>c" + cells + "</table>"
    lines = "<table><tr>" + "<td>a column that is fairly wide" * 100 + "<tr>" + "<td>" * 100 + "x<br>" * 5000 + "</table>"
    spans = "<table>" + "<tr><td colspan=1000>a<td colspan=999999999999>b" * 500 + "</table>"
    for page in (wide, lines, spans):
        assert len(visible_text(page)) < 10 * len(page)
    assert "399  b" in visible_text(wide)
