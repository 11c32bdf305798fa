"""Runnable completion jobs: read the tables in a data folder and run one operator.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``. The run parameters come from the most recent scheduled run
in ``refresh_runs`` plus the title lists in ``title_rules``; the variant jobs
change one parameter of that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonflow.operators import catalog, engagement, funnel
from seasonflow.params import RunParams
from seasonflow.sources.tables import latest_scheduled_params, read_viewing_facts

# Parameter changes of the completion-rollup variants.
PCT90_FINISH = 90
MIN10_MINUTES = 10
SHORT_LOOKBACK_DAYS = 28


def _run(spark: SparkSession, data_dir: str, op, **changes) -> DataFrame:
    p: RunParams = latest_scheduled_params(spark, data_dir)
    if changes:
        p = p.replace(**changes)
    return op(read_viewing_facts(spark, data_dir), p)


def recent_premieres(spark, data_dir):
    return _run(spark, data_dir, engagement.recent_premieres)


def normalize_episode_dates(spark, data_dir):
    return _run(spark, data_dir, engagement.normalize_episode_dates)


def flag_engaged(spark, data_dir):
    return _run(spark, data_dir, engagement.flag_engaged)


def flag_finished(spark, data_dir):
    return _run(spark, data_dir, engagement.flag_finished)


def viewer_histories(spark, data_dir):
    return _run(spark, data_dir, engagement.viewer_histories)


def canonical_episode_titles(spark, data_dir):
    return _run(spark, data_dir, catalog.canonical_episode_titles)


def episode_sequence(spark, data_dir):
    return _run(spark, data_dir, catalog.episode_sequence)


def adjusted_season_length(spark, data_dir):
    return _run(spark, data_dir, catalog.adjusted_season_length)


def episode_availability(spark, data_dir):
    return _run(spark, data_dir, catalog.episode_availability)


def episode_bounds(spark, data_dir):
    return _run(spark, data_dir, catalog.episode_bounds)


def series_thresholds(spark, data_dir):
    return _run(spark, data_dir, catalog.series_thresholds)


def movie_thresholds(spark, data_dir):
    return _run(spark, data_dir, catalog.movie_thresholds)


def threshold_spine(spark, data_dir):
    return _run(spark, data_dir, catalog.threshold_spine)


def viewer_flags(spark, data_dir):
    return _run(spark, data_dir, funnel.viewer_flags)


def completion_counts(spark, data_dir):
    return _run(spark, data_dir, funnel.completion_counts)


def completion_rollup(spark, data_dir):
    return _run(spark, data_dir, funnel.completion_rollup)


def completion_rollup_pct90(spark, data_dir):
    """The rollup with finishing at 90 % of runtime; the stored 75 % flag no longer applies."""
    return _run(spark, data_dir, funnel.completion_rollup, finish_pct_threshold=PCT90_FINISH)


def completion_rollup_min10(spark, data_dir):
    """The rollup with engagement at ten minutes of watch time."""
    return _run(spark, data_dir, funnel.completion_rollup, min_threshold_mins=MIN10_MINUTES)


def completion_rollup_short_lookback(spark, data_dir):
    """The rollup over premieres of the last 28 days, as a fast daily refresh computes it."""
    return _run(spark, data_dir, funnel.completion_rollup, lookback_days=SHORT_LOOKBACK_DAYS)
