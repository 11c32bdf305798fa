"""Runnable audience jobs over the viewing facts of a data folder.

Each job takes ``(spark, data_dir)``. A view counts as engaged from two minutes
on and as finished from 75 % of the runtime. The survivorship jobs cover the same
premieres as the latest scheduled refresh and use its thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonflow.operators import audience, coviewing, models, sketches
from seasonflow.params import RunParams
from seasonflow.sources.tables import latest_scheduled_params, read_viewing_facts


def _run(spark: SparkSession, data_dir: str, op) -> DataFrame:
    return op(read_viewing_facts(spark, data_dir), RunParams())


def window_over_window_starters(spark, data_dir):
    return _run(spark, data_dir, audience.window_over_window_starters)


def season_leaderboard(spark, data_dir):
    return _run(spark, data_dir, audience.season_leaderboard)


def segment_share(spark, data_dir):
    return _run(spark, data_dir, audience.segment_share)


def cross_segment_starters(spark, data_dir):
    return _run(spark, data_dir, audience.cross_segment_starters)


def per_episode_engagement(spark, data_dir):
    return _run(spark, data_dir, audience.per_episode_engagement)


def survivorship_counts(spark, data_dir):
    return audience.survivorship_counts(read_viewing_facts(spark, data_dir), latest_scheduled_params(spark, data_dir))


def distinct_episode_survivorship(spark, data_dir):
    return audience.distinct_episode_survivorship(read_viewing_facts(spark, data_dir), latest_scheduled_params(spark, data_dir))


def finishers_by_window(spark, data_dir):
    return _run(spark, data_dir, audience.finishers_by_window)


def viewer_season_progress(spark, data_dir):
    return _run(spark, data_dir, audience.viewer_season_progress)


def next_season_retention(spark, data_dir):
    return _run(spark, data_dir, audience.next_season_retention)


def viewer_season_counts(spark, data_dir):
    return _run(spark, data_dir, audience.viewer_season_counts)


def watch_depth_histogram(spark, data_dir):
    return _run(spark, data_dir, audience.watch_depth_histogram)


def season_co_viewing(spark, data_dir):
    return _run(spark, data_dir, coviewing.season_co_viewing)


def audience_overlap_components(spark, data_dir):
    return _run(spark, data_dir, coviewing.audience_overlap_components)


def approx_distinct_starters(spark, data_dir):
    return _run(spark, data_dir, sketches.approx_distinct_starters)


def approx_watch_minutes_quantiles(spark, data_dir):
    return _run(spark, data_dir, sketches.approx_watch_minutes_quantiles)


def completion_propensity(spark, data_dir):
    return _run(spark, data_dir, models.completion_propensity)


def starters_forecast(spark, data_dir):
    return _run(spark, data_dir, models.starters_forecast)


def episode_dropoff_points(spark, data_dir):
    return _run(spark, data_dir, audience.episode_dropoff_points)


def binge_velocity(spark, data_dir):
    return _run(spark, data_dir, audience.binge_velocity)
