"""Drawing the documents that look most like a target collection.

Texts are bags of word runs, hashed into buckets by CRC-32. A bucket is worth
more the more common it is in the target than among the documents. A document's
weight is the worth of all its runs, and seeded Gumbel noise on top turns taking
the highest scores into drawing without replacement by weight.

Each piece of text gets a dictionary of its distinct words between delimiters,
as an Aho-Corasick automaton. A word carries its CRC and its length. One scan
emits them in text order, and the CRC of a longer run is composed from those of
neighbouring words, so no text but the dictionary is ever hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonflow.llm.tables import materialise, read_table

#: Bytes of text that share a dictionary, and that a worker counts at a time.
PIECE_BYTES, GROUP_BYTES = 1 << 22, 1 << 23
#: Words are ASCII digits and letters, lower-cased, and everything beyond ASCII.
FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _zero_bytes() -> np.ndarray:
    """For 2**k zero bytes after a text: what each byte of its CRC adds to the new CRC."""
    step = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ (step & np.uint32(1)) * np.uint32(0xEDB88320)  # the polynomial of CRC-32
    steps = [step]
    for _ in range(31):
        steps.append(_stepped(steps[-1], steps[-1]))
    return np.stack(steps)


def _stepped(step: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return step[0][crcs & 255] ^ step[1][crcs >> 8 & 255] ^ step[2][crcs >> 16 & 255] ^ step[3][crcs >> 24]


ZERO_BYTES = _zero_bytes()


def joined_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRCs of texts put together, from those of both parts and the byte lengths of the second."""
    for k in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> k & 1, _stepped(ZERO_BYTES[k], first), first)
    return first ^ second


def scanned_words(text: bytes) -> np.ndarray:
    """For every word of a folded text that starts and ends in a space: its end, length, CRC and CRC after a space."""
    found = []
    start = 0
    while start < len(text) - 1:
        end = text.find(b" ", min(start + PIECE_BYTES, len(text) - 1)) + 1
        piece = text[start:end]
        words = list(set(piece.split()))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(words):
            automaton.add_word(f" {word.decode('latin-1')} ", i)
        if words:
            automaton.make_automaton()
            payload = np.array([(len(w), zlib.crc32(w), zlib.crc32(b" " + w)) for w in words], np.int64)
            matches = automaton.iter(piece.decode("latin-1"))
            at, which = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            found.append(np.column_stack([start + at, payload[which]]))
        start = end - 1  # the space belongs to both pieces
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def run_crcs(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and the text and CRC of every run of up to ``longest`` words."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    at, length, crc, spaced = scanned_words(b" " + b" ".join(text.translate(FOLDED) for text in texts) + b" ").T
    owner = np.searchsorted(ends, at)
    crc, spaced = crc.astype(np.uint32), spaced.astype(np.uint32)
    owners, runs, run = [owner], [crc], crc
    for more in range(1, longest):
        run = joined_crcs(run[:-1], spaced[more:], length[more:] + 1)
        whole = owner[more:] == owner[: len(run)]
        owners.append(owner[more:][whole])
        runs.append(run[whole])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(runs)


def _bags(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(ids: list[pa.Scalar], texts: list[bytes]) -> pa.RecordBatch:
        words, owner, crc = run_crcs(texts, longest)
        cells, counts = np.unique(owner * buckets + crc % buckets, return_counts=True)
        cuts = pa.array(np.searchsorted(cells, np.arange(len(texts) + 1) * buckets), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (cells % buckets, counts)]
        n_features = np.bincount(owner, minlength=len(texts))
        columns = [pa.array(ids, pa.int64()), pa.array(words, pa.int64()), pa.array(n_features, pa.int64()), *lists]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "buckets", "counts"])

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= GROUP_BYTES:
                    yield counted(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield counted(ids, texts)

    return bags


def bags_of_runs(texts: DataFrame, doc_id: str, longest: int, buckets: int) -> DataFrame:
    """doc_id, n_words, n_features and how often (``counts``) each of the text's ``buckets`` occurs."""
    rows = texts.select(F.col(doc_id).cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    kind = "doc_id long, n_words long, n_features long, buckets array<int>, counts array<int>"
    return materialise(rows.mapInArrow(_bags(longest, buckets), kind), "bags-of-runs")


def bucket_totals(bags: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets)
        for batch in batches:
            held = (batch[name].flatten().to_numpy() for name in ("buckets", "counts"))
            totals += np.bincount(next(held), next(held), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].astype(np.int64))], ["bucket", "n"])

    rows = bags.select("buckets", "counts").mapInArrow(summed, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets)
    for bucket, n in rows.collect():  # one row a bucket at most
        totals[bucket] = n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common each bucket is in the target, smoothed by one."""
    size = len(documents)
    ratio = (target + 1) * (documents.sum() + size) / ((documents + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weight(gains: np.ndarray) -> Callable[..., Column]:
    @F.pandas_udf(T.LongType())
    def weight(buckets: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([int(gains[b] @ n) for b, n in zip(buckets, counts, strict=True)], dtype="int64")

    return weight


def _positions(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their place in the given order, from 1, as ``position``; no task holds more than its range."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id is the partition's number and, below 33 bits, the row's number in it.
    placed = materialise(placed.withColumn("at", F.monotonically_increasing_id()), "documents-by-score")
    part = F.shiftright("at", 33).alias("part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("size"))  # one row a partition
    earlier = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    nth = F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return (
        placed.withColumn("part", F.shiftright("at", 33))
        .join(sizes.select("part", earlier.alias("earlier")), "part")
        .withColumn("position", F.col("earlier") + nth)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Every row's doc_id, n_features, weight, score and, where it is drawn, its rank from 1.

    Drawn are ``percent`` % of the documents with at least ``least_words`` words,
    rounded down: those with the highest scores, ties to the smaller id. The
    same seed draws the same documents. ``longest`` is the number of words in
    the longest runs that count as features.

    A null or empty text has no features and weight 0. Rows that share an id are
    documents of their own with the same noise. A row without an id has a weight
    but no score and is never drawn. Of the target only ``text`` is read; an
    empty one makes common words a loss. Other columns are left out.
    """
    bags = bags_of_runs(docs, "doc_id", longest, buckets)
    wanted = bags_of_runs(target.withColumn("_no_id", F.lit(None)), "_no_id", longest, buckets)
    gains = bucket_gains(bucket_totals(bags, buckets), bucket_totals(wanted, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = (
        bags.withColumn("weight", _weight(gains)("buckets", "counts"))
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even))))
        .withColumn("eligible", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
        .select("doc_id", "n_features", "weight", "score", "eligible")
    )
    placed = _positions(scored, F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    draws = placed.filter("eligible").count() * percent // 100
    rank = F.when(F.col("position") <= draws, F.col("position"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark texts, and everyone's score."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
