"""Structured Streaming jobs over landed viewing facts.

Facts land as Parquet files, one folder per load; the stream reads them with
the declared schema. Every job is restartable from its checkpoint folder:
file sinks are exactly-once through their commit log, and ``foreachBatch``
writers commit each micro-batch id at most once through ``BatchLog``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seasonflow.functions.expressions import engaged
from seasonflow.operators.quality import missing_reason
from seasonflow.params import RunParams
from seasonflow.sources.files import finished_markers, read_marker, write_marker
from seasonflow.sources.scratch import deal, materialise
from seasonflow.sources.tables import FACT_NAMES, FACT_SCHEMA

_WINDOW = ["season_display_title", "series_premiere_dt", "days_since_premiere"]


def read_fact_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files landing under ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(FACT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


class BatchLog:
    """An append-only table written from ``foreachBatch``, exactly once per batch id.

    Each batch writes its rows to a fresh folder and then a marker that names
    the folder. A replayed batch whose marker is finished is skipped. One that
    was stopped earlier, even while writing the marker, is written again into a
    new folder; the old one is never read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.names = [f.name for f in schema.fields]

    def committed(self, batch_id: int) -> bool:
        return read_marker(self.spark, f"{self.root}/commits/{batch_id}") is not None

    def write(self, batch_id: int, rows: DataFrame) -> None:
        if self.committed(batch_id):
            return
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.select(*self.names).write.parquet(folder)
        write_marker(self.spark, f"{self.root}/commits/{batch_id}", folder)

    def read(self, before: int | None = None) -> DataFrame:
        """All committed rows, or those of batches before ``before``."""
        folders = finished_markers(self.spark, f"{self.root}/commits")
        paths = [folder for batch, folder in folders.items() if before is None or batch < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.names)


# ------------------------------------------------------------------ quarantine


QUARANTINE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)])


def start_quarantine(
    stream: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Route valid rows to the clean fact sink and keyless rows, with a reason, to quarantine.

    Two file-sink queries over the same source; each sink's commit log makes
    it exactly-once across restarts.
    """
    tagged = stream.select(*FACT_NAMES, missing_reason().alias("reason"))
    valid = tagged.filter(F.col("reason").isNull()).select(*FACT_NAMES)
    invalid = tagged.filter(F.col("reason").isNotNull())
    out = []
    for name, df, path in (("clean", valid, clean_dir), ("quarantine", invalid, quarantine_dir)):
        w = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{checkpoint_dir}/{name}"
        ).outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        out.append(w.start())
    return out


def read_file_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed to a streaming file sink (read through its commit log)."""
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------------ dedup

_CONTENT = [c for c in FACT_NAMES if c != "loaded_at"]


# A delivery and two hashes of its content, by which later copies are recognised.
DELIVERY_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("hash_a", T.LongType()), T.StructField("hash_b", T.LongType())])


def start_fact_dedup(
    stream: DataFrame, sink_root: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Pass each distinct delivery once, at its first (earliest) arrival.

    Rows equal in every column but loaded_at are copies (NULL = NULL, NaN =
    NaN). Each micro-batch keeps its earliest copy per group and drops groups
    already emitted by earlier batches. Both are recognised by 128 bits of
    hash, so a delivery that comes once is never sent between tasks. Copies share
    their window's end, so only the history of the batch's windows is compared.
    """
    spark = stream.sparkSession
    log = BatchLog(spark, sink_root, DELIVERY_SCHEMA)
    hashes = [F.xxhash64(F.lit(side), *_CONTENT) for side in "ab"]
    # A null leaves a hash as it is, so which columns are null is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in _CONTENT])

    key = ["hash_a", "hash_b"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        named = batch.withColumns({"hash_a": F.xxhash64(hashes[0], nulls), "hash_b": F.xxhash64(hashes[1], nulls)})
        ends = F.broadcast(batch.select(F.col("cohort_window_end_dt").alias("end")).distinct())
        emitted = log.read(before=batch_id).join(ends, F.col("cohort_window_end_dt").eqNullSafe(F.col("end")), "left_semi")
        arrived = named.select(*key, F.lit(1).alias("now"), F.lit(0).alias("before"))
        arrived = arrived.unionByName(emitted.select(*key, F.lit(0).alias("now"), F.lit(1).alias("before")))
        repeated = arrived.groupBy(*key).agg(F.sum("now").alias("now"), F.sum("before").alias("before")).filter("now > 0 AND now + before > 1")
        repeated = materialise(repeated, "repeated-deliveries")
        copies = named.join(repeated.filter("before = 0"), key, "left_semi")
        firsts = copies.groupBy(*key, *_CONTENT).agg(F.min("loaded_at").alias("loaded_at"))
        log.write(batch_id, named.join(repeated, key, "left_anti").unionByName(firsts))

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def deduplicated_facts(spark: SparkSession, sink_root: str) -> DataFrame:
    """The distinct deliveries passed on so far."""
    return BatchLog(spark, sink_root, DELIVERY_SCHEMA).read().select(*FACT_NAMES)


# ------------------------------------------------------------------ window starters


# What a batch saw of a viewer in a window.
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("season_display_title", T.StringType()),
        T.StructField("series_premiere_dt", T.DateType()),
        T.StructField("days_since_premiere", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("engaged", T.BooleanType()),
        T.StructField("rows_seen", T.LongType()),
    ]
)


def start_window_starters(
    stream: DataFrame, p: RunParams, sink_root: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Keep the viewers of every season window, with their number of rows and whether they engaged.

    Each micro-batch is summed up to one row per window and viewer, and committed
    per batch id. Nothing is held in memory between batches and no batch reads
    earlier ones, so the stream keeps its pace however many viewers there are.
    A late row of any age still counts in its own window.
    """
    log = BatchLog(stream.sparkSession, sink_root, SEEN_SCHEMA)
    rows = stream.filter(
        F.col("season_display_title").isNotNull()
        & F.col("series_premiere_dt").isNotNull()
        & F.col("days_since_premiere").isNotNull()
    ).select(*_WINDOW, "user_id", F.coalesce(engaged(p.min_threshold_mins), F.lit(False)).alias("engaged"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy(*_WINDOW, "user_id").agg(F.bool_or("engaged").alias("engaged"), F.count(F.lit(1)).alias("rows_seen"))
        log.write(batch_id, seen)

    w = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return [w.start()]


def window_starters_result(spark: SparkSession, sink_root: str) -> DataFrame:
    """The current result per window: a viewer whom several batches saw is counted once."""
    seen = deal(BatchLog(spark, sink_root, SEEN_SCHEMA).read(), *_WINDOW, "user_id")
    viewers = seen.groupBy(*_WINDOW, "user_id").agg(F.bool_or("engaged").alias("engaged"), F.sum("rows_seen").alias("rows_seen"))
    return viewers.groupBy(*_WINDOW).agg(F.count_if("engaged").alias("starters"), F.sum("rows_seen").alias("rows_seen"))


# ------------------------------------------------------------------ rollup


def start_completion_rollup(
    stream: DataFrame,
    p: RunParams,
    facts_root: str,
    rollup_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the published completion rollup current as facts stream in.

    Each micro-batch is appended to the landed-fact log exactly once, then the
    lookback range of the rollup is recomputed from the log and committed as a
    new table version, as a scheduled refresh does. A restart replays at most
    the uncommitted batch; recomputing is idempotent, so nothing is lost or
    counted twice.
    """
    from seasonflow.plans.publishing import refresh_published

    spark = stream.sparkSession
    log = BatchLog(spark, facts_root, FACT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, batch)
        refresh_published(spark, log.read(), p, rollup_root)

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 minutes")
    return w.start()
