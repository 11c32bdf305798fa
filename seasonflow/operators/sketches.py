"""Approximate aggregates: distinct starters and watch-minute quantiles.

Both are mergeable sketches that Spark combines map-side (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary for percentiles), so a season
holding a third of all rows costs one partial sketch per task, not a shuffle
of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged, is_finite
from seasonflow.params import RunParams

# HyperLogLog++ relative standard deviation; 1 % keeps estimates well inside 5 %.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most 1 / accuracy of the row count.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_starters(facts: DataFrame, p: RunParams) -> DataFrame:
    """Estimated distinct engaged viewers per (title, days_since_premiere)."""
    rows = facts.filter(F.col("season_display_title").isNotNull() & F.col("days_since_premiere").isNotNull())
    user = F.when(engaged(p.min_threshold_mins), F.col("user_id"))
    return rows.groupBy("season_display_title", "days_since_premiere").agg(
        F.approx_count_distinct(user, rsd=DISTINCT_RSD).alias("approx_starters")
    )


def approx_watch_minutes_quantiles(facts: DataFrame, p: RunParams) -> DataFrame:
    """Approximate median and 90th percentile of minutes per episode view, per title."""
    m = F.col("episode_watch_minutes")
    rows = facts.filter(F.col("season_display_title").isNotNull() & is_finite(m) & (m >= 0))
    q = F.percentile_approx(m, [0.5, 0.9], PERCENTILE_ACCURACY)
    return rows.groupBy("season_display_title").agg(q.alias("q"), F.count(F.lit(1)).alias("views")).select(
        "season_display_title",
        F.col("q")[0].alias("p50_minutes"),
        F.col("q")[1].alias("p90_minutes"),
        "views",
    )
