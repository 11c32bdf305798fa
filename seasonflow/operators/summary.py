"""Distinct viewers, season starts and completions for all combinations of segments at once."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged, int_text
from seasonflow.operators.audience import SEASON, windowed
from seasonflow.params import RunParams
from seasonflow.sources.scratch import deal, materialise

SEGMENTS = ["is_original", "genre", "platform_group", "plan_tier"]


def season_segments(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per viewer, season and segment: whether they started it there, and the episodes engaged in its last window.

    ``last`` holds the last window's days and the episode numbers. A row stands
    for all windows and episodes of a viewer in a season, so this table is a small
    part of the facts. It is the only thing that reads them.
    """
    watched = engaged(p.min_threshold_mins)
    intended = int_text("episodes_intended_total")
    key = [*SEASON, "user_id", *SEGMENTS]
    views = windowed(facts).select(
        *key,
        "days_since_premiere",
        (watched & F.coalesce(intended > 1, F.lit(False))).alias("started"),
        F.when(watched, int_text("episode_number")).alias("episode"),
        intended.alias("intended"),
    )
    windows = deal(views, *SEASON, "user_id").groupBy(*key, "days_since_premiere").agg(
        F.bool_or("started").alias("started"),
        F.sort_array(F.collect_set("episode")).alias("episodes"),
        F.max("intended").alias("intended"),
    )
    return windows.groupBy(*key).agg(
        F.bool_or("started").alias("started"),
        F.max(F.struct(F.col("days_since_premiere").alias("days"), "episodes")).alias("last"),
        F.max("intended").alias("intended"),
    )


def _grouping(columns: tuple[str, ...]) -> Column:
    """The row's segment under one grouping: columns outside it are NULL."""
    values = [(F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in SEGMENTS[1:]]
    original = (F.col("is_original") if "is_original" in columns else F.lit(None).cast("boolean")).alias("is_original")
    return F.struct(F.lit(",".join(columns)).alias("grouped_by"), original, *values)


def executive_audience_summary(facts: DataFrame, p: RunParams) -> DataFrame:
    """Viewers, starts, completions and completion rate for every subset of the four segments.

    A start is a viewer and season. It is completed if the viewer has engaged
    with as many episodes as intended by the season's latest window. Viewers and
    starts count once in each row, however many of the finer rows they are in.
    Everything per viewer happens where the viewer's rows are; only counts move on.
    """
    segments = materialise(season_segments(facts, p), "season-segments")
    latest = segments.groupBy(*SEASON).agg(F.max("last.days").alias("latest"), F.max("intended").alias("planned"))
    dealt = deal(segments.join(latest, SEASON), "user_id", copies=2 ** len(SEGMENTS))
    in_latest = F.when(F.col("last.days") == F.col("latest"), F.col("last.episodes"))
    completed = F.size(F.array_distinct(F.flatten(F.collect_list(in_latest)))) >= F.max("planned")
    segment = F.struct(*SEGMENTS)
    starts = (
        dealt.groupBy("user_id", *SEASON)
        .agg(completed.alias("completed"), F.collect_set(F.when(F.col("started"), segment)).alias("held"))
        .select("user_id", *SEASON, "completed", F.inline("held"))
    )
    groupings = [_grouping(c) for n in range(len(SEGMENTS), -1, -1) for c in combinations(SEGMENTS, n)]
    group = ["grouped_by", *SEGMENTS]
    once = starts.select("user_id", *SEASON, "completed", F.inline(F.array(*groupings))).distinct()
    viewers = once.groupBy("user_id", *group).agg(
        F.count(F.lit(1)).alias("starts"), F.count_if("completed").alias("completions")
    )
    totals = viewers.groupBy(*group).agg(
        F.count("user_id").alias("viewers"), F.sum("starts").alias("starts"), F.sum("completions").alias("completions")
    )
    return totals.withColumn("completion_rate", F.col("completions") / F.col("starts"))
