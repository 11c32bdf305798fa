"""Audience overlap between seasons: co-viewing counts and overlap clusters.

Titles are numbered once, so the self-join on the viewer moves two small numbers
per row. Every pair of titles is counted where it arises; only the partial
counts of pairs are shuffled, never the pairs of each viewer. A viewer of very
many titles streams through the join without being gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged
from seasonflow.operators.components import connected_components
from seasonflow.params import RunParams
from seasonflow.sources.scratch import materialise


def engaged_title_viewers(facts: DataFrame, p: RunParams) -> DataFrame:
    """Distinct (title, viewer) pairs with at least one engaged row."""
    return (
        facts.filter(F.col("season_display_title").isNotNull() & engaged(p.min_threshold_mins))
        .select("season_display_title", "user_id")
        .distinct()
    )


def shared_viewer_counts(pairs_source: DataFrame) -> DataFrame:
    """(season_a < season_b, shared_users > 0) from distinct (title, viewer) rows."""
    title = F.col("season_display_title")
    # Numbers need not be dense: a title's number is only compared and looked up again.
    titles = pairs_source.select(title).distinct().withColumn("code", F.monotonically_increasing_id())
    titles = materialise(titles, "title-codes")
    coded = pairs_source.join(titles, "season_display_title").select("user_id", "code")
    coded = materialise(coded, "coded-viewers")
    a, b = coded.withColumnRenamed("code", "a"), coded.withColumnRenamed("code", "b")
    counts = a.join(b, "user_id").filter("a < b").groupBy("a", "b").agg(F.count("*").alias("shared_users"))
    named = counts.join(titles.select(F.col("code").alias("a"), title.alias("title_a")), "a").join(
        titles.select(F.col("code").alias("b"), title.alias("title_b")), "b"
    )
    return named.select(
        F.least("title_a", "title_b").alias("season_a"), F.greatest("title_a", "title_b").alias("season_b"), "shared_users"
    )


def season_co_viewing(facts: DataFrame, p: RunParams) -> DataFrame:
    """For every pair of titles sharing an engaged viewer: shared and total viewers, Jaccard index."""
    ev = engaged_title_viewers(facts, p)
    shared = shared_viewer_counts(ev)
    users = ev.groupBy("season_display_title").agg(F.count(F.lit(1)).alias("n"))
    ua = users.select(F.col("season_display_title").alias("season_a"), F.col("n").alias("users_a"))
    ub = users.select(F.col("season_display_title").alias("season_b"), F.col("n").alias("users_b"))
    out = shared.join(ua, "season_a").join(ub, "season_b")
    return out.select(
        "season_a",
        "season_b",
        "shared_users",
        "users_a",
        "users_b",
        (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))).alias("jaccard"),
    )


# Two seasons are linked when at least this many viewers engaged with both.
MIN_SHARED_VIEWERS = 25


def audience_overlap_components(facts: DataFrame, p: RunParams) -> DataFrame:
    """Clusters of seasons linked by at least MIN_SHARED_VIEWERS shared engaged viewers."""
    ev = engaged_title_viewers(facts, p)
    alone = ev.select(F.col("season_display_title").alias("a"), F.col("season_display_title").alias("b")).distinct()
    edges = (
        shared_viewer_counts(ev)
        .filter(F.col("shared_users") >= MIN_SHARED_VIEWERS)
        .select(F.col("season_a").alias("a"), F.col("season_b").alias("b"))
    )
    labels = connected_components(edges.unionByName(alone))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("season_display_title"), "component", "component_size"
    )
