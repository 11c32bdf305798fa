"""Rates and reports over a published completion rollup.

All inputs are rollup-shaped DataFrames (39 columns). Per-season "latest
window" selections aggregate first and join back, instead of a window over the
season key, so a season holding a third of all rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.expressions import safe_ratio
from seasonflow.sources.tables import DIMENSION_NAMES, ROLLUP_COUNTS

# Rate pairs (numerator M, denominator M), 1-based over the 16 counts: each
# count over the funnel step it refines.
RATE_PAIRS = [
    (1, 2), (3, 2), (4, 2), (5, 3), (6, 3), (7, 4), (8, 4), (9, 1),
    (10, 1), (11, 3), (12, 3), (13, 4), (14, 4), (15, 1), (16, 1),
]

SEASON = ["season_label", "premiere_date", "season_number"]
SEGMENT = SEASON + ["cohort_days_since_premiere", "platform_group", "plan_tier"]


def _m(i: int) -> Column:
    return F.col(ROLLUP_COUNTS[i - 1])


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def latest_rows(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows of ``df`` whose ``order_col`` is the largest within their ``keys`` group."""
    latest = df.groupBy(*keys).agg(F.max(order_col).alias("_latest"))
    joined = _null_safe_join(df, latest, keys)
    return joined.filter(F.col(order_col) == F.col("_latest")).drop("_latest")


def completion_rates(rollup: DataFrame) -> DataFrame:
    """The 23 dimensions plus fifteen rates, each count over its funnel denominator."""
    rates = [safe_ratio(_m(a), _m(b)).alias(f"rate_m{a}_over_m{b}") for a, b in RATE_PAIRS]
    return rollup.select(*DIMENSION_NAMES, *rates)


def funnel_report(rollup: DataFrame) -> DataFrame:
    """The completion funnel in reading order: newest premieres first, thresholds ascending."""
    starters = F.col("cnt_users_any_ep_time_threshold")
    return rollup.select(
        "season_label",
        "premiere_date",
        "season_number",
        "cohort_days_since_premiere",
        "platform_group",
        "plan_tier",
        "threshold_episode_n",
        "episode_number",
        starters.alias("starters"),
        F.col("cnt_users_ge_threshold_eps_time").alias("survivors"),
        safe_ratio("cnt_users_ge_threshold_eps_time", starters).alias("survivorship_rate"),
        safe_ratio("cnt_users_episode_pct_threshold", starters).alias("episodic_completion_rate"),
    ).orderBy(
        F.col("premiere_date").desc_nulls_last(),
        F.col("season_label").asc_nulls_last(),
        F.col("season_number").asc_nulls_last(),
        F.col("cohort_days_since_premiere").asc_nulls_last(),
        F.col("platform_group").asc_nulls_last(),
        F.col("plan_tier").asc_nulls_last(),
        F.col("threshold_episode_n").asc_nulls_last(),
    )


def survivorship_curve(rollup: DataFrame) -> DataFrame:
    """Per season at its latest window: starters, survivors and finishers by threshold."""
    latest = latest_rows(rollup, SEASON, "cohort_days_since_premiere")
    return (
        latest.groupBy(*SEASON, "cohort_days_since_premiere", "threshold_episode_n")
        .agg(
            F.sum("cnt_users_any_ep_time_threshold").alias("starters"),
            F.sum("cnt_users_ge_threshold_eps_time").alias("survivors"),
            F.sum("cnt_users_episode_pct_threshold").alias("episode_finishers"),
        )
        .withColumn("survivorship_rate", safe_ratio("survivors", "starters"))
        .withColumn("episodic_completion_rate", safe_ratio("episode_finishers", "starters"))
    )


def threshold_dropoff(rollup: DataFrame) -> DataFrame:
    """Share of viewers reaching x-1 episodes who also reached x, per window and segment."""
    s = rollup.groupBy(*SEGMENT, "threshold_episode_n").agg(
        F.sum("cnt_users_ge_threshold_eps_time").alias("survivors")
    )
    w = Window.partitionBy(*SEGMENT).orderBy("threshold_episode_n")
    return (
        s.withColumn("_prev_x", F.lag("threshold_episode_n").over(w))
        .withColumn("survivors_prev", F.lag("survivors").over(w))
        .filter((F.col("threshold_episode_n") >= 2) & (F.col("_prev_x") == F.col("threshold_episode_n") - 1))
        .select(
            *SEGMENT,
            "threshold_episode_n",
            "survivors_prev",
            "survivors",
            safe_ratio("survivors", "survivors_prev").alias("step_retention"),
        )
    )


def completion_by_genre_model(rollup: DataFrame) -> DataFrame:
    """Season finish rates by genre, release model and original status."""
    finals = latest_rows(rollup, SEASON, "cohort_days_since_premiere").filter(
        F.col("threshold_episode_n") == F.col("episodes_total_adjusted")
    )
    return (
        finals.groupBy("genre", "release_model", "is_original_flag")
        .agg(
            F.count_distinct(*SEASON).alias("seasons"),
            F.sum("cnt_users_any_ep_time_threshold").alias("starters"),
            F.sum("cnt_users_n_of_ge_n_eps_time").alias("finishers"),
        )
        .withColumn("finish_rate", safe_ratio("finishers", "starters"))
    )


# Funnel laws every consistent rollup row keeps: (name, smaller, larger).
FUNNEL_LAWS = [
    ("m3_le_m2", 3, 2),
    ("m4_le_m3", 4, 3),
    ("m5_le_m3", 5, 3),
    ("m6_le_m5", 6, 5),
    ("m7_le_m4", 7, 4),
    ("m8_le_m7", 8, 7),
    ("m9_le_m1", 9, 1),
    ("m10_le_m1", 10, 1),
    ("m15_le_m1", 15, 1),
    ("m16_le_m1", 16, 1),
]


def rollup_consistency_violations(rollup: DataFrame) -> DataFrame:
    """One row per rollup row and funnel law it breaks; a NULL operand breaks nothing."""
    broken = [F.when(_m(a) > _m(b), F.lit(name)) for name, a, b in FUNNEL_LAWS]
    broken.append(
        F.when(
            F.col("episodes_total_available") > F.col("episodes_total_adjusted"), F.lit("available_le_adjusted")
        )
    )
    return (
        rollup.select(
            *SEGMENT[:4], "platform_group", "plan_tier", "threshold_episode_n", F.explode(F.array(*broken)).alias("law")
        )
        .filter(F.col("law").isNotNull())
    )
