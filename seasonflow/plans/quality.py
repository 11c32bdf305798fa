"""Runnable load, quarantine and data-quality jobs over a data folder.

The load jobs publish their output as versioned tables under the session's
shared checkpoint folder: each run writes a new folder and commits it in one
small manifest write, so a run stopped half way leaves the previous version
in place and a rerun publishes the same rows, none lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seasonflow.operators import quality
from seasonflow.sources.published import VersionedTable
from seasonflow.sources.storage import storage_root
from seasonflow.sources.tables import (
    FACT_SCHEMA,
    latest_scheduled_params,
    read_title_rules,
    read_viewing_facts,
)

QUARANTINE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)])
DEDUP_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("deliveries", T.LongType(), True)])


def publish(spark: SparkSession, root: str, schema: T.StructType, rows: DataFrame) -> DataFrame:
    """Commit ``rows`` as the new version of the table at ``root`` and return it."""
    table = VersionedTable(spark, root, schema)
    table.replace_all(rows)
    return table.read()


def load_viewing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid fact rows as the clean fact table (and the rest to quarantine)."""
    facts = read_viewing_facts(spark, data_dir)
    publish(spark, storage_root(spark, data_dir, "quarantine"), QUARANTINE_SCHEMA, quality.quarantined_facts(facts))
    return publish(spark, storage_root(spark, data_dir, "clean_facts"), FACT_SCHEMA, quality.valid_facts(facts))


def quarantine_viewing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rows that cannot reach any rollup, with their reason."""
    facts = read_viewing_facts(spark, data_dir)
    return publish(
        spark, storage_root(spark, data_dir, "quarantine"), QUARANTINE_SCHEMA, quality.quarantined_facts(facts)
    )


def dedup_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts with re-sent deliveries collapsed."""
    facts = read_viewing_facts(spark, data_dir)
    return publish(
        spark, storage_root(spark, data_dir, "deduplicated_facts"), DEDUP_SCHEMA, quality.dedup_fact_deliveries(facts)
    )


def data_quality_summary(spark, data_dir):
    return quality.data_quality_summary(read_viewing_facts(spark, data_dir))


def duplicate_fact_rows(spark, data_dir):
    return quality.duplicate_fact_rows(read_viewing_facts(spark, data_dir))


def grain_conflicts(spark, data_dir):
    return quality.grain_conflicts(read_viewing_facts(spark, data_dir))


def conflicting_season_metadata(spark, data_dir):
    return quality.conflicting_season_metadata(read_viewing_facts(spark, data_dir))


def episode_title_variants(spark, data_dir):
    return quality.episode_title_variants(read_viewing_facts(spark, data_dir))


def unparseable_episode_numbers(spark, data_dir):
    return quality.unparseable_episode_numbers(read_viewing_facts(spark, data_dir))


def phantom_episode_views(spark, data_dir):
    return quality.phantom_episode_views(read_viewing_facts(spark, data_dir), latest_scheduled_params(spark, data_dir))


def late_arriving_facts(spark, data_dir):
    return quality.late_arriving_facts(read_viewing_facts(spark, data_dir))


def invalid_watch_minutes(spark, data_dir):
    return quality.invalid_watch_minutes(read_viewing_facts(spark, data_dir))


def episode_number_gaps(spark, data_dir):
    return quality.episode_number_gaps(read_viewing_facts(spark, data_dir))


def unmatched_title_rules(spark, data_dir):
    return quality.unmatched_title_rules(read_title_rules(spark, data_dir), read_viewing_facts(spark, data_dir))


def implausible_season_totals(spark, data_dir):
    return quality.implausible_season_totals(read_viewing_facts(spark, data_dir))
