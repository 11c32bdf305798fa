"""Streaming jobs run over all that has landed so far.

``landing`` is the folder where fact files arrive; without it, the new rows of
the folder's ``viewing_facts`` are landed first. Each job runs its stream with
an available-now trigger and returns the current result. Its state lies beside
the published tables of ``data_dir``, so the next run goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonflow.sources.published import PublishedRollup
from seasonflow.sources.storage import storage_root
from seasonflow.sources.tables import latest_scheduled_params
from seasonflow.streaming import facts as streams
from seasonflow.streaming.landing import land_facts

# Bumped whenever a stream's shape changes, so saved state of an older shape is never resumed.
STATE_VERSION = "v4"


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def streaming_window_starters(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    root = storage_root(spark, data_dir, f"stream_window_starters_{STATE_VERSION}")
    p = latest_scheduled_params(spark, data_dir)
    _await(streams.start_window_starters(streams.read_fact_stream(spark, landing or land_facts(spark, data_dir), 16), p, f"{root}/sink", f"{root}/ckpt"))
    return streams.window_starters_result(spark, f"{root}/sink")


def streaming_quarantine(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    root = storage_root(spark, data_dir, f"stream_quarantine_{STATE_VERSION}")
    _await(
        streams.start_quarantine(
            streams.read_fact_stream(spark, landing or land_facts(spark, data_dir), 16), f"{root}/clean", f"{root}/quarantine", f"{root}/ckpt"
        )
    )
    return streams.read_file_sink(spark, f"{root}/quarantine", streams.QUARANTINE_SCHEMA)


def streaming_fact_dedup(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    root = storage_root(spark, data_dir, f"stream_dedup_{STATE_VERSION}")
    _await([streams.start_fact_dedup(streams.read_fact_stream(spark, landing or land_facts(spark, data_dir), 16), f"{root}/sink", f"{root}/ckpt")])
    return streams.deduplicated_facts(spark, f"{root}/sink")


def streaming_completion_rollup(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    root = storage_root(spark, data_dir, f"stream_rollup_{STATE_VERSION}")
    p = latest_scheduled_params(spark, data_dir)
    q = streams.start_completion_rollup(
        streams.read_fact_stream(spark, landing or land_facts(spark, data_dir), 32), p, f"{root}/facts", f"{root}/rollup", f"{root}/ckpt"
    )
    _await([q])
    return PublishedRollup(spark, f"{root}/rollup").read()
