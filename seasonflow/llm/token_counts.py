"""Token counts with a SentencePiece model, whatever the length of a document.

A short text is encoded at once. A huge one is encoded in chunks that overlap,
so memory stays bounded. Two neighbouring chunks are spliced at a boundary
inside their overlap where both have the same token on its left and the same
token on its right. That boundary is stable: byte-pair merges are greedy, so a
sequence of tokens is the encoding of its text exactly if every pair of
neighbours would stay apart on its own, and after the splice every pair of
neighbours stands next to each other in one of the two encodings. Where no such
boundary exists, the overlap is widened.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from seasonflow.llm.tables import read_table

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


class ChunkCounter:
    """Counts a text's tokens chunk by chunk."""

    def __init__(self, model: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.encode = (encoder := SentencePieceProcessor(model_file=model)).encode
        self.chunk, self.overlap = chunk, overlap
        size = encoder.vocab_size()
        byte = {i: int(encoder.id_to_piece(i)[3:5], 16) for i in range(size) if encoder.is_byte(i)}
        self.inside = np.array([0x80 <= byte.get(i, 0) < 0xC0 for i in range(size)])
        #: Characters of the text behind each token. A character spelled in bytes counts at its first byte.
        self.width = np.array([1 if i in byte else len(encoder.id_to_piece(i)) for i in range(size)])
        self.width[self.inside] = 0

    def _tokens(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a stretch of text and where in the text each token begins."""
        ids = np.array(self.encode(text[start:end]), dtype=np.int64)
        # The encoder puts one space before the text, which no character stands for.
        return ids, start - 1 + np.concatenate([[0], np.cumsum(self.width[ids])[:-1]])

    def _splice(self, left: tuple, right: tuple) -> tuple[int, int] | None:
        """The index of the first token after a stable common boundary, in both encodings."""
        # The token after a boundary must begin a character; a chunk's first token has a space of its own.
        a = np.flatnonzero((left[1] > right[1][0] + 1) & ~self.inside[left[0]])
        b = 2 + np.flatnonzero(~self.inside[right[0][2:]])
        _, i, j = np.intersect1d(left[1][a], right[1][b], return_indices=True)
        a, b = a[i], b[j]
        same = (left[0][a] == right[0][b]) & (left[0][a - 1] == right[0][b - 1])
        return (int(a[same][0]), int(b[same][0])) if same.any() else None

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(self.encode(text))
        start, end, overlap = 0, self.chunk, self.overlap
        left, first, total = self._tokens(text, 0, end), 0, 0
        while end < len(text):
            if overlap >= end - start:  # the whole chunk overlaps: make it longer
                end = start + 2 * (end - start)
                left, overlap = self._tokens(text, start, end), self.overlap
                continue
            right_start, right_end = end - overlap, end - overlap + self.chunk + overlap
            right = self._tokens(text, right_start, right_end)
            at = self._splice(left, right)
            if at is None or at[0] < first:
                overlap *= 2
                continue
            total += at[0] - first
            left, first, start, end, overlap = right, at[1], right_start, right_end, self.overlap
        return total + len(left[0]) - first


@cache
def _counter(model: str) -> ChunkCounter:
    return ChunkCounter(model)


def token_count(text: Column | str, model: str) -> Column:
    """The number of tokens that the model file gives a text; 0 for a null or empty one."""

    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(model).count)

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and ``over_limit`` (more tokens than ``limit``), one row per row of ``docs``."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token count of every document under the model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model)
