"""Line deduplication against levelled, sorted runs of line hashes.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case. A key that several documents hold stays in the one with the
smallest ``doc_id``; the others lose all their lines with that key.

Keys seen so far are kept as immutable runs, each a table bucketed and sorted
by the 128-bit hash of the key. A new batch is reduced to one row per key,
merge-anti-joined with every run, and what is left becomes a new run. Once a
level holds ``fanout`` runs they are merged into one run of the next level, so
a key is rewritten only a logarithmic number of times. The runs' buckets match
the shuffle of the batch: old keys are never shuffled again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonflow.llm.tables import materialise, read_table, scratch_folder, shuffle_partitions

SPACE = b" \t\n\x0b\x0c\r"
#: Shorter keys (in code points), such as blank lines and bullets, never count as repeats.
MIN_KEY_CHARS = 10


def line_key(line: bytes) -> bytes | None:
    """The 128-bit hash of a line's key, or None if the key is too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < MIN_KEY_CHARS or (len(key) < 4 * MIN_KEY_CHARS and len(key.decode()) < MIN_KEY_CHARS):
        return None
    return xxhash.xxh3_128_digest(key)


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found = {line_key(line) for line in text.split(b"\n")} - {None}
            ids += [doc_id] * len(found)
            keys += found
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])


def line_keys(docs: DataFrame) -> DataFrame:
    """One row (doc_id, key) for each distinct key of a document; rows without an id or text have none."""
    held = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).dropna()
    return held.mapInArrow(_distinct_keys, "doc_id long, key binary")


class LineRuns:
    """The keys of all lines seen so far."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 2):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.buckets = shuffle_partitions(spark)
        self.levels: list[list[str]] = []

    def _write(self, keys: DataFrame, level: int) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            keys.write.bucketBy(self.buckets, "key")
            .sortBy("key")
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        return self.spark.table(name)

    def _compact(self) -> None:
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged = reduce(DataFrame.union, map(self.spark.table, self.levels[level]))
                self.levels[level] = []
                self._write(merged.repartition(self.buckets, "key"), level + 1)

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (doc_id, key) rows; return those that repeat an earlier or smaller document."""
        self._compact()
        first = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        for run in (name for level in reversed(self.levels) for name in level):
            first = first.join(self.spark.table(run).select("key"), "key", "left_anti")
        # Joined on both columns, a line that many documents share is spread over all tasks.
        return lines.join(self._write(first, 0), ["key", "doc_id"], "left_anti")

    def close(self) -> None:
        """Forget the runs' tables; their files stay in the folder."""
        for name in (name for level in self.levels for name in level):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.levels = []


_KEPT = T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType())


@F.pandas_udf(_KEPT)
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, dropped, strict=True):
        lines = text.split("\n")
        if keys is None:
            rows.append((text, len(lines), 0))
        else:
            gone = set(keys)
            kept = [line for line in lines if line_key(line.encode()) not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that a document of smaller id holds, plus ``n_lines`` and ``n_dropped``.

    The documents enter the runs in ``batches`` ranges of ascending id, as
    deliveries would. A null text counts as one empty line. Rows that share an
    id count as one document. Rows without an id keep all their lines. Columns
    of the names ``n_lines`` and ``n_dropped`` are replaced, others are kept.
    """
    spark = docs.sparkSession
    bounds = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.col("doc_id") > bound).cast("int") for bound in sorted(set(bounds))) + F.lit(0)
    lines = materialise(line_keys(docs).withColumn("batch", batch), "line-keys")
    runs = LineRuns(spark, scratch_folder(spark, "line-runs"))
    repeats = [
        materialise(runs.add(lines.filter(F.col("batch") == i).select("doc_id", "key")), "repeated-lines")
        for i in range(len(set(bounds)) + 1)
    ]
    runs.close()
    gone = reduce(DataFrame.union, repeats).groupBy("doc_id").agg(F.collect_list("key").alias("_dropped_keys"))
    joined = docs.join(gone.withColumnRenamed("doc_id", "_dropped_id"), F.col("doc_id") == F.col("_dropped_id"), "left")
    done = _without_lines(F.coalesce("text", F.lit("")), "_dropped_keys")
    return (
        joined.withColumn("_done", done)
        .withColumns({name: F.col(f"_done.{name}") for name in ("text", "n_lines", "n_dropped")})
        .drop("_done", "_dropped_id", "_dropped_keys")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the text that line deduplication leaves."""
    done = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
