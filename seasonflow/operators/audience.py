"""Audience analytics over viewing facts: starters, survivorship, finishers,
retention, segment shares and viewing depth.

Distinct-viewer counts are computed in stages whose first grouping key
includes the user, so a season holding a third of all rows is spread over
many tasks; later stages only see per-viewer or per-group partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged, finished, int_text, is_finite
from seasonflow.operators.catalog import season_thresholds_end
from seasonflow.operators.engagement import recent_premieres
from seasonflow.params import RunParams
from seasonflow.sources.scratch import deal

WINDOW = ["season_display_title", "series_premiere_dt", "days_since_premiere"]
SEASON = ["season_display_title", "series_premiere_dt"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def windowed(facts: DataFrame) -> DataFrame:
    return facts.filter(
        F.col("season_display_title").isNotNull()
        & F.col("series_premiere_dt").isNotNull()
        & F.col("days_since_premiere").isNotNull()
    )


def _viewer_window_engagement(facts: DataFrame, min_mins: int, extra: list[str] | None = None) -> DataFrame:
    """Per window (plus ``extra`` keys) and viewer: whether the viewer engaged."""
    keys = WINDOW + (extra or []) + ["user_id"]
    return windowed(facts).groupBy(*keys).agg(F.bool_or(engaged(min_mins)).alias("eng"))


def window_starters(facts: DataFrame, min_mins: int) -> DataFrame:
    """Distinct engaged viewers per (title, premiere, days); 0 for windows without one."""
    return (
        _viewer_window_engagement(facts, min_mins)
        .groupBy(*WINDOW)
        .agg(F.count_if("eng").alias("starters"))
    )


def window_over_window_starters(facts: DataFrame, p: RunParams) -> DataFrame:
    """Cumulative starters per season window and how many joined since the previous window."""
    s = window_starters(facts, p.min_threshold_mins)
    w = Window.partitionBy(*SEASON).orderBy("days_since_premiere")
    return s.select(*WINDOW, "starters", (F.col("starters") - F.lag("starters").over(w)).alias("new_starters"))


def _latest_window(facts: DataFrame) -> DataFrame:
    """Each season's largest days_since_premiere."""
    return windowed(facts).groupBy(*SEASON).agg(F.max("days_since_premiere").alias("days_since_premiere"))


LEADERBOARD_SIZE = 10


def season_leaderboard(facts: DataFrame, p: RunParams, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """The seasons with most engaged viewers in their latest window, ranked."""
    latest = window_starters(facts, p.min_threshold_mins).join(_latest_window(facts), WINDOW, "left_semi")
    order = [F.col("starters").desc(), F.col("season_display_title").asc(), F.col("series_premiere_dt").asc()]
    top = latest.orderBy(*order).limit(size)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("leaderboard_rank"),
        *WINDOW,
        "starters",
    )


def segment_share(facts: DataFrame, p: RunParams) -> DataFrame:
    """How each season's latest-window starters split across platform groups and plan tiers."""
    latest_facts = windowed(facts).join(_latest_window(facts), WINDOW, "left_semi")
    per_seg = _viewer_window_engagement(latest_facts, p.min_threshold_mins, ["platform_group", "plan_tier"]).filter("eng")
    seg = per_seg.groupBy(*WINDOW, "platform_group", "plan_tier").agg(F.count(F.lit(1)).alias("starters"))
    season = (
        per_seg.select(*WINDOW, "user_id").distinct().groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("season_starters"))
    )
    return seg.join(season, WINDOW).select(
        "season_display_title",
        "series_premiere_dt",
        "platform_group",
        "plan_tier",
        "days_since_premiere",
        "starters",
        "season_starters",
        (F.col("starters") / F.col("season_starters")).alias("share"),
    )


def cross_segment_starters(facts: DataFrame, p: RunParams) -> DataFrame:
    """True distinct starters per season window next to the per-segment sum the rollup implies."""
    per_seg = _viewer_window_engagement(facts, p.min_threshold_mins, ["platform_group", "plan_tier"])
    per_user = per_seg.groupBy(*WINDOW, "user_id").agg(
        F.bool_or("eng").alias("eng"), F.count_if("eng").alias("segments")
    )
    return per_user.groupBy(*WINDOW).agg(
        F.count_if("eng").alias("distinct_starters"), F.sum("segments").cast("bigint").alias("segment_starter_sum")
    )


def per_episode_engagement(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per season episode and window: viewers, engaged viewers, finishers and minutes watched.

    Minutes count each (viewer, platform, tier) once, at its largest finite
    value (negatives as 0), so re-sent rows do not add up.
    """
    m = F.col("episode_watch_minutes")
    rows = facts.filter(F.col("season_display_title").isNotNull() & F.col("days_since_premiere").isNotNull())
    key = ["season_display_title", "episode_number", "days_since_premiere"]
    seg = rows.groupBy(*key, "user_id", "platform_group", "plan_tier").agg(
        F.max(F.when(is_finite(m), F.greatest(m, F.lit(0.0)))).alias("mins"),
        F.bool_or(engaged(p.min_threshold_mins)).alias("eng"),
        F.bool_or(finished(p.finish_pct_threshold)).alias("fin"),
    )
    user = seg.groupBy(*key, "user_id").agg(
        F.sum("mins").alias("mins"), F.bool_or("eng").alias("eng"), F.bool_or("fin").alias("fin")
    )
    return user.groupBy(*key).agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if("eng").alias("engaged_viewers"),
        F.count_if("fin").alias("finished_viewers"),
        F.sum("mins").alias("minutes_watched"),
    )


# ---------------------------------------------------------------- survivorship

SURVIVAL_GROUP = [
    "season_display_title",
    "series_display_title",
    "season_number",
    "series_premiere_dt",
    "days_since_premiere",
    "platform_group",
    "plan_tier",
]


def _survival(facts: DataFrame, p: RunParams, per_viewer_k: Column) -> DataFrame:
    """Starters and viewers reaching x, for x in 1..N, from a per-viewer measure k.

    Viewers are first reduced to their k, then to a histogram of k capped at
    the group's N, and only the histogram is expanded over thresholds, so the
    work after the first aggregation is independent of the number of viewers.
    """
    rows = recent_premieres(facts, p).filter(
        F.col("season_display_title").isNotNull()
        & F.col("series_display_title").isNotNull()
        & F.col("season_number").isNotNull()
        & F.col("days_since_premiere").isNotNull()
        & (int_text("episodes_intended_total") > F.lit(1))
    )
    viewers = rows.groupBy(*SURVIVAL_GROUP, "user_id").agg(
        per_viewer_k.alias("k"), F.max(season_thresholds_end(p)).alias("n")
    )
    hist = viewers.groupBy(*SURVIVAL_GROUP, "k").agg(F.count(F.lit(1)).alias("users"), F.max("n").alias("n"))
    g = Window.partitionBy(*SURVIVAL_GROUP)
    hist = hist.withColumn("n", F.max("n").over(g))
    groups = hist.groupBy(*SURVIVAL_GROUP).agg(
        F.max("n").alias("n"), F.sum(F.when(F.col("k") >= 1, F.col("users"))).alias("starters")
    )
    spine = groups.filter(F.col("n") >= 1).select(
        *SURVIVAL_GROUP,
        F.coalesce("starters", F.lit(0)).cast("bigint").alias("starters"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("threshold_x"),
    )
    reached = (
        hist.filter((F.col("k") >= 1) & (F.col("n") >= 1))
        .select(
            *SURVIVAL_GROUP,
            "users",
            F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("k").cast("bigint"), F.col("n")))).alias(
                "threshold_x"
            ),
        )
        .groupBy(*SURVIVAL_GROUP, "threshold_x")
        .agg(F.sum("users").alias("reached_x"))
    )
    out = null_safe_join(spine, reached, SURVIVAL_GROUP + ["threshold_x"], "left")
    return out.select(
        *SURVIVAL_GROUP,
        "threshold_x",
        "starters",
        F.coalesce("reached_x", F.lit(0)).cast("bigint").alias("reached_x"),
    )


def survivorship_counts(facts: DataFrame, p: RunParams) -> DataFrame:
    """Of each window's starters, how many engaged with at least x episode rows (duplicates count)."""
    return _survival(facts, p, F.count_if(engaged(p.min_threshold_mins)))


def distinct_episode_survivorship(facts: DataFrame, p: RunParams) -> DataFrame:
    """Survivorship counting distinct integer episode values engaged, not rows."""
    k = F.count_distinct(F.when(engaged(p.min_threshold_mins), int_text("episode_number")))
    return _survival(facts, p, k)


# ---------------------------------------------------------------- finishers


def _season_intended(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SEASON).agg(F.max(int_text("episodes_intended_total")).alias("intended"))


def finishers_by_window(facts: DataFrame, p: RunParams) -> DataFrame:
    """Viewers who engaged with every intended episode, per season window, and first-time finishers."""
    rows = windowed(facts).filter(int_text("episodes_intended_total") > F.lit(1))
    episode = F.when(engaged(p.min_threshold_mins), int_text("episode_number")).alias("episode")
    views = deal(rows.select(*WINDOW, "user_id", episode), *SEASON, "user_id")
    per_user = views.groupBy(*WINDOW, "user_id").agg(F.count_distinct("episode").alias("eps"))
    per_user = per_user.join(_season_intended(rows), SEASON).withColumn(
        "done", F.col("eps") >= F.col("intended")
    )
    first_done = (
        per_user.filter("done")
        .groupBy(*SEASON, "user_id")
        .agg(F.min("days_since_premiere").alias("days_since_premiere"))
        .groupBy(*WINDOW)
        .agg(F.count(F.lit(1)).alias("new_finishers"))
    )
    windows = per_user.groupBy(*WINDOW).agg(F.count_if("done").alias("finishers"))
    return windows.join(first_done, WINDOW, "left").select(
        *WINDOW, "finishers", F.coalesce("new_finishers", F.lit(0)).cast("bigint").alias("new_finishers")
    )


def viewer_season_progress(facts: DataFrame, p: RunParams) -> DataFrame:
    """Each viewer's episodes engaged and finished in their season's latest window."""
    rows = windowed(facts)
    latest_rows = rows.join(_latest_window(facts), WINDOW, "left_semi")
    ep = int_text("episode_number")
    progress = latest_rows.groupBy(*SEASON, "user_id").agg(
        F.count_distinct(F.when(engaged(p.min_threshold_mins), ep)).alias("engaged_episodes"),
        F.count_distinct(F.when(finished(p.finish_pct_threshold), ep)).alias("finished_episodes"),
    )
    return progress.join(_season_intended(rows), SEASON).select(
        *SEASON,
        "user_id",
        "engaged_episodes",
        "finished_episodes",
        (F.col("engaged_episodes") >= F.col("intended")).alias("completed"),
    )


# ---------------------------------------------------------------- retention


def _engaged_titles(facts: DataFrame, min_mins: int) -> DataFrame:
    return (
        facts.filter(F.col("season_display_title").isNotNull() & engaged(min_mins))
        .select("season_display_title", "user_id")
        .distinct()
    )


def next_season_retention(facts: DataFrame, p: RunParams) -> DataFrame:
    """Of the viewers engaged with season s of a series, how many engaged with season s + 1."""
    s = int_text("season_number")
    rows = facts.filter(F.col("series_display_title").isNotNull() & s.isNotNull())
    present = rows.select("series_display_title", s.alias("season_number")).distinct()
    pairs = present.join(
        present.select("series_display_title", (F.col("season_number") - 1).alias("season_number")),
        ["series_display_title", "season_number"],
    ).select("series_display_title", "season_number", (F.col("season_number") + 1).alias("next_season_number"))
    eng = (
        rows.filter(engaged(p.min_threshold_mins))
        .select("series_display_title", s.alias("season_number"), "user_id")
        .distinct()
    )
    nxt = eng.select("series_display_title", (F.col("season_number") - 1).alias("season_number"), "user_id")
    per_user = eng.join(
        nxt.withColumn("ret", F.lit(True)), ["series_display_title", "season_number", "user_id"], "left"
    )
    counts = per_user.groupBy("series_display_title", "season_number").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.coalesce("ret", F.lit(False))).alias("returned")
    )
    out = pairs.join(counts, ["series_display_title", "season_number"], "left")
    viewers = F.coalesce("viewers", F.lit(0)).cast("bigint")
    returned = F.coalesce("returned", F.lit(0)).cast("bigint")
    return out.select(
        "series_display_title",
        "season_number",
        "next_season_number",
        viewers.alias("viewers"),
        returned.alias("returned"),
        F.when(viewers != 0, returned / viewers).alias("retention_rate"),
    )


def viewer_season_counts(facts: DataFrame, p: RunParams) -> DataFrame:
    """Distribution of viewers by the number of seasons they engaged with."""
    per_user = _engaged_titles(facts, p.min_threshold_mins).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("seasons_started")
    )
    return per_user.groupBy("seasons_started").agg(F.count(F.lit(1)).alias("users"))


# Watch depth is reported in tenths of runtime; a tenth at or above 10 is "whole episode".
DEPTH_BUCKETS = 10


def watch_depth_histogram(facts: DataFrame, p: RunParams) -> DataFrame:
    """How much of each episode viewers watched, in tenths of runtime, per season.

    Each viewer-episode counts once, at its latest window and largest minutes.
    """
    m, r = F.col("episode_watch_minutes"), F.col("episode_runtime_minutes")
    rows = facts.filter(
        F.col("season_display_title").isNotNull() & is_finite(m) & (m >= 0) & is_finite(r) & (r > 0)
    )
    kept = rows.groupBy("season_display_title", "episode_number", "user_id", "platform_group", "plan_tier").agg(
        F.max(F.struct(F.col("days_since_premiere"), m.alias("m"), r.alias("r"))).alias("best")
    )
    bucket = F.least(F.floor(F.lit(float(DEPTH_BUCKETS)) * F.col("best.m") / F.col("best.r")), F.lit(DEPTH_BUCKETS))
    return kept.groupBy("season_display_title", bucket.cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("views")
    )


# ---------------------------------------------------------------- drop-off and pace


def episode_dropoff_points(facts: DataFrame, p: RunParams) -> DataFrame:
    """Where audiences stop: viewers by the last episode they engaged with, per season's latest window."""
    rows = windowed(facts).join(_latest_window(facts), WINDOW, "left_semi")
    ep = int_text("episode_number")
    last = (
        rows.groupBy(*SEASON, "user_id")
        .agg(F.max(F.when(engaged(p.min_threshold_mins), ep)).alias("last_episode"))
        .filter(F.col("last_episode").isNotNull())
    )
    per_ep = last.groupBy(*SEASON, "last_episode").agg(F.count(F.lit(1)).alias("viewers"))
    total = last.groupBy(*SEASON).agg(F.count(F.lit(1)).alias("season_viewers"))
    return per_ep.join(total, SEASON).select(
        *SEASON, "last_episode", "viewers", (F.col("viewers") / F.col("season_viewers")).alias("share")
    )


# Binge pace is read from the first cohort window.
FIRST_WINDOW_DAYS = 7


def binge_velocity(facts: DataFrame, p: RunParams) -> DataFrame:
    """How fast binge drops are consumed: viewers by distinct episodes engaged in the first window."""
    rows = windowed(facts).filter(
        (F.col("release_model") == F.lit("Binge")) & (F.col("days_since_premiere") == FIRST_WINDOW_DAYS)
    )
    per_user = (
        rows.groupBy(*SEASON, "user_id")
        .agg(F.count_distinct(F.when(engaged(p.min_threshold_mins), int_text("episode_number"))).alias("n"))
        .filter(F.col("n") >= 1)
    )
    return per_user.groupBy(*SEASON, F.col("n").alias("episodes_engaged")).agg(F.count(F.lit(1)).alias("viewers"))
