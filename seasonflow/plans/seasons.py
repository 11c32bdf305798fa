"""Jobs on seasons over the tables of a data folder: records, activity and replayed refreshes.

Each takes ``(spark, data_dir)``. A view counts as engaged from two minutes on.
Jobs that publish a table take its address as ``target``, in any file system
that Spark reaches; without one it lies under ``spark.checkpoint.dir``. A
stopped job leaves the last published version as it was, and a rerun completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonflow.operators import activity, models, reach, season_records, summary
from seasonflow.operators.replay import replay_refreshes
from seasonflow.params import RunParams
from seasonflow.plans.quality import publish
from seasonflow.sources.published import TracedRollup, VersionedTable
from seasonflow.sources.scratch import materialise
from seasonflow.sources.storage import storage_root
from seasonflow.sources.tables import (
    FACT_SCHEMA,
    RULE_NO_BINGE_CAP,
    RULE_USE_AIR_DATE,
    latest_scheduled_params,
    read_refresh_runs,
    read_rollup_history,
    read_title_rules,
    read_viewing_facts,
    rule_title_lists,
)


def scheduled_refresh_replay(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replay all scheduled refreshes on the published rollup and publish what they leave, with each row's run.

    Every run sees only the facts that had landed when it was requested. The
    result can be refreshed further by ``refresh_rollup`` with the same target.
    """
    lists = rule_title_lists(read_title_rules(spark, data_dir), (RULE_NO_BINGE_CAP, RULE_USE_AIR_DATE))
    runs = read_refresh_runs(spark, data_dir).filter("trigger = 'scheduled'")
    published, facts = read_rollup_history(spark, data_dir), read_viewing_facts(spark, data_dir)
    table = TracedRollup(spark, target or storage_root(spark, data_dir, "replayed_rollup"))
    table.replace_all(replay_refreshes(published, facts, runs, lists[RULE_NO_BINGE_CAP], lists[RULE_USE_AIR_DATE]))
    return table.read()


def season_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the catalog: one record per season, with its episodes."""
    catalog = season_records.season_catalog(read_viewing_facts(spark, data_dir))
    return publish(spark, target or storage_root(spark, data_dir, "season_catalog"), catalog.schema, catalog)


def metadata_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the dated versions of every season's metadata, and the facts with the metadata valid when they landed.

    The versions are the result. The facts lie beside them: in ``facts`` below ``target``.
    """
    root = (target or storage_root(spark, data_dir, "metadata_history")).rstrip("/")
    facts = read_viewing_facts(spark, data_dir)
    by_date = materialise(season_records.metadata_by_date(facts), "metadata-by-date")
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("metadata_version", T.LongType())])
    publish(spark, f"{root}/facts", schema, season_records.facts_as_landed(facts, by_date))
    versions = season_records.metadata_history(by_date)
    return publish(spark, f"{root}/versions", versions.schema, versions)


def weekly_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who watched each season anew, kept on, came back or lapsed, window by window."""
    return activity.weekly_active_viewers(read_viewing_facts(spark, data_dir), RunParams())


def caught_up_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers who have kept up with every available episode of the seasons that the latest scheduled run covers."""
    return activity.caught_up_viewers(read_viewing_facts(spark, data_dir), latest_scheduled_params(spark, data_dir))


def completion_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long starters take to finish a season, by release model."""
    return activity.completion_time_curve(read_viewing_facts(spark, data_dir), RunParams())


def starters_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far off the week-13 forecast was, repeated as of every scheduled refresh."""
    runs = read_refresh_runs(spark, data_dir).filter("trigger = 'scheduled'")
    return models.starters_forecast_backtest(read_viewing_facts(spark, data_dir), runs, RunParams())


def executive_audience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, starts and completions for every combination of segments, with all subtotals."""
    return summary.executive_audience_summary(read_viewing_facts(spark, data_dir), RunParams())


def audience_sketches(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Which platforms reach viewers of a season that no other platform reaches, told from stored summaries.

    The summaries of facts that landed since the last run are added to the table
    first. Earlier facts are not read again, except those of the last date, whose
    summaries are replaced since more may have landed on it.
    """
    facts = read_viewing_facts(spark, data_dir)
    schema = T.StructType.fromDDL(reach.AUDIENCE_SUMMARY)
    table = VersionedTable(spark, target or storage_root(spark, data_dir, "audience_summaries"), schema, "landed_on")
    last = table.read().agg(F.max("landed_on")).first()[0]
    if last is None:
        table.replace_all(reach.audience_summaries(facts, RunParams()))
    else:
        recent = facts.filter(F.col("loaded_at") >= F.lit(last).cast("timestamp_ntz"))
        table.replace_from(last, reach.audience_summaries(recent, RunParams()))
    return reach.platform_reach(table.read())


def season_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which at least 25 viewers took up seasons."""
    return reach.season_paths(read_viewing_facts(spark, data_dir), RunParams())


def smallest_season_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few seasons that together reach 90 % of all viewers."""
    return reach.smallest_season_bundle(read_viewing_facts(spark, data_dir), RunParams())
