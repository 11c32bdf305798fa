"""Byte-pair encoding with a tokenization automaton, and decoding by its arc labels.

The automaton reads tokens and accepts exactly the sequences that byte-pair
merging leaves. Its state is the last token read. It starts with every symbol
allowed after every other. Each merge of u and v then adds a gadget that parts
them: no token that ends in u at that moment may be followed by one that begins
with v. Tokens are numbered so that both kinds are ranges: as states in the order
of a tree in which each token hangs below its right part, and as input in the
order of the tree of left parts, the youngest branches first. So the compiled
table holds, for every state, the ranges of tokens that have no transition.

A word has a single accepted path, and so has each of its beginnings. They are
extended from left to right, and the labels of the word's path are its token
ids; decoding emits the labels' text.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.tables import read_table

#: Words that a Python worker keeps with their encoding before the older ones fade.
REMEMBERED = 150_000
#: Rows and bytes that a worker gathers before it hands them on.
BATCH_ROWS, BATCH_BYTES = 2_000, 8_000_000
_SPACES = regex.compile(r"\p{White_Space}+")
#: Keys in the table of spellings: the end of a word, and the token that a path spells.
END, TOKEN = "\n", ""
#: Separators that Python splits at but Unicode does not count as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class Recent:
    """Remembers what a function returned for the keys of late: up to twice ``REMEMBERED`` of them."""

    def __init__(self, function: Callable):
        self.function, self.new, self.old = function, {}, {}

    def __getitem__(self, key):
        found = self.new.get(key)
        if found is None:
            found = self.old.get(key)
            if found is None:
                found = self.function(key)
            if len(self.new) >= REMEMBERED:
                self.old, self.new = self.new, {}
            self.new[key] = found
        return found


def compile_merges(n_tokens: int, merges: list[tuple[int, int, int]]) -> tuple[list[array], list[int]]:
    """The transition table of the merges (left part, right part, merged token), in their order.

    Returns each token's barred ranges, as ascending starts and stops in turn, and
    each token's number as input. y may follow x if y's number lies in none of x's ranges.
    """
    below_right, below_left = [1] * n_tokens, [1] * n_tokens  # sizes of the branches
    for u, v, merged in reversed(merges):
        below_right[v] += below_right[merged]
        below_left[u] += below_left[merged]
    parents_right, parents_left = {w: v for _, v, w in merges}, {w: u for u, _, w in merges}
    state, number = _numbered(below_right, parents_right), _numbered(below_left, parents_left)
    grown_right, grown_left = [0] * n_tokens, [0] * n_tokens  # what hangs below a token so far
    ranges: list[list[tuple[int, int]]] = [[] for _ in range(n_tokens)]
    for u, v, merged in merges:
        # Of three equal tokens the first two merge, so u may not be followed by the merged one either.
        barred = (number[v], number[v] + below_left[v] - grown_left[v])
        grown_right[v] += below_right[merged]
        grown_left[u] += below_left[merged]
        for x in range(state[u], state[u] + below_right[u] - grown_right[u]):
            ranges[x].append(barred)
    return [_joined(ranges[x]) for x in state], number


def _numbered(below: list[int], parents: dict[int, int]) -> list[int]:
    """Each token's place in a tree, parents first and the youngest branches next to them.

    ``parents`` lists the merged tokens from the oldest to the youngest.
    """
    places, free = [0] * len(below), 0
    for token, size in enumerate(below):
        if token not in parents:
            places[token], free = free, free + size
    ends = {}
    for token, parent in parents.items():
        end = ends.get(parent, places[parent] + below[parent])
        places[token] = ends[parent] = end - below[token]
    return places


def _joined(ranges: list[tuple[int, int]]) -> array:
    """Ranges that are apart or inside each other, without the inner ones."""
    bounds = array("i")
    for start, stop in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if not bounds or start > bounds[-1]:
            bounds.extend((start, stop))
        elif stop > bounds[-1]:
            bounds[-1] = stop
    return bounds


class TokenAutomaton:
    """The automaton of a vocabulary file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.symbols = byte_symbols()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merges = [(self.ids[u], self.ids[v], self.ids[u + v]) for u, v in pairs]
        self.barred, self.number = compile_merges(max(self.ids.values()) + 1, merges)
        self.table: dict = {}
        for token, i in self.ids.items():
            self._add_token(token, i)
        self.words = Recent(lambda word: self.path("".join([self.symbols[b] for b in word.encode()])))
        self.chunks = Recent(self._chunk)

    def _add_token(self, token: str, i: int) -> None:
        """Enter a token's characters into the table of spellings. The end of a word reads as one more character."""
        at = self.table
        text = token.removesuffix(self.end)
        for char in text + (END if text != token else ""):
            at = at.setdefault(char, {})
        at[TOKEN] = i

    def path(self, word: str) -> list[int]:
        """The token ids of a word in byte symbols."""
        word += END
        size, number = len(word), self.number
        reached: list[tuple[int, int] | None] = [None] * (size + 1)  # last token and its start, by end
        for start in range(size):
            barred = self.barred[reached[start][0]] if start else ()
            at = self.table
            for stop in range(start, size):
                at = at.get(word[stop])
                if at is None:
                    break
                token = at.get(TOKEN)
                if token is not None and bisect_right(barred, number[token]) % 2 == 0:
                    reached[stop + 1] = (token, start)
            if reached[size]:
                break
        ids, stop = [], size
        while stop:
            token, stop = reached[stop]
            ids.append(token)
        return ids[::-1]

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """The packed ids and the decoded text of a stretch without white space."""
        ids: list[int] = []
        # Sigma is lowered by itself, not by its place in the word.
        lowered = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        for word in self.split.findall(lowered):
            ids += self.words[word]
        return struct.pack(f"<{len(ids)}I", *ids), " ".join([self.labels[i] for i in ids])

    def encode(self, text: str) -> tuple[bytes, str]:
        """A text's token ids, packed as little-endian unsigned 32-bit integers, and its decoded text."""
        ids, texts, chunks = [], [], self.chunks
        for k, part in enumerate(self.specials.split(text)):
            if k % 2:
                ids.append(self.special[part].to_bytes(4, "little"))
                texts.append(part)
                continue
            for chunk in _SPACES.split(part) if _SEPARATORS.search(part) else part.split():
                found = chunks.new.get(chunk) or chunks[chunk]
                if found[0]:
                    ids.append(found[0])
                    texts.append(found[1])
        return b"".join(ids), " ".join(texts)

    def decode(self, ids: bytes) -> str:
        return " ".join([self.labels[i] for i in memoryview(ids).cast("I")])


@cache
def _automaton(vocabulary: str) -> TokenAutomaton:
    return TokenAutomaton(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, ids (packed little-endian unsigned 32-bit integers) and decoded text of every row.

    A null text counts as empty and gives no ids and an empty decoded text.
    Special tokens written out in a text become those tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, names = _automaton(vocabulary), ["doc_id", "ids", "decoded"]
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
            )

        kinds = [pa.int64(), pa.binary(), pa.string()]
        for given in batches:
            for doc_id, text in zip(given["doc_id"], given["text"], strict=True):
                ids, decoded = automaton.encode(text.as_py())
                rows.append((doc_id.as_py(), ids, decoded))
                held += len(ids) + len(decoded)
                if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = texts.mapInArrow(encode, "doc_id long, ids binary, decoded string")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text, with the vocabulary in the folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
