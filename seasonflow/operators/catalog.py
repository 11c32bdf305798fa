"""Season catalog operators: episode titles and positions, season length,
availability, bounds and the threshold spine.

There is no catalog table: title metadata is repeated on every fact row. Each
operator here therefore starts with an aggregation of the in-lookback facts
down to catalog grain (seasons x windows x episodes), which Spark computes with
a map-side partial aggregate, so only catalog-sized data is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.expressions import int_text, is_blank
from seasonflow.operators.engagement import normalized_episode_date, recent_premieres
from seasonflow.params import RunParams
from seasonflow.sources.scratch import deal

EPISODE_KEY = ["season_display_title", "series_display_title", "season_number", "episode_number"]
SEASON_KEY = ["season_display_title", "series_display_title", "season_number"]
AVAILABILITY_KEY = [
    "season_display_title",
    "series_display_title",
    "release_model",
    "episodes_initial_drop",
    "episodes_intended_total",
    "season_number",
    "days_since_premiere",
    "cohort_week",
]
METADATA_KEY = [
    "season_display_title",
    "series_display_title",
    "season_number",
    "genre",
    "release_model",
    "is_original",
    "episodes_initial_drop",
    "episodes_intended_total",
    "days_since_premiere",
    "cohort_week",
]
LENGTH_KEY = ["season_display_title", "release_model", "episodes_initial_drop", "episodes_intended_total"]
THRESHOLD_COLUMNS = METADATA_KEY + [
    "episodes_total_available",
    "episodes_available_raw",
    "episodes_total_adjusted",
    "batch_first_episode_number",
    "batch_final_episode_number",
    "batch_penultimate_episode_number",
    "completion_episode_threshold",
]


# ---------------------------------------------------------------- titles


def _primary_title_variants(facts: DataFrame, p: RunParams) -> DataFrame:
    """Distinct viewers per episode and display-title variant on the chosen platform.

    A task tells apart the viewers dealt to it, not all of those in its part of a file.
    """
    views = (
        recent_premieres(facts, p)
        .filter(F.col("platform_group") == F.lit(p.platform_filter))
        .select(*p.run_keys, *EPISODE_KEY, "episode_display_title", "user_id")
    )
    return (
        deal(views, *p.run_keys, "season_display_title", "episode_number", "user_id")
        .groupBy(*p.run_keys, *EPISODE_KEY, "episode_display_title")
        .agg(F.count_distinct("user_id").alias("users_cnt"))
    )


def episode_labels(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per episode its canonical title, that title's viewer count and its position."""
    return labels_from(_primary_title_variants(facts, p), p)


def labels_from(variants: DataFrame, p: RunParams) -> DataFrame:
    """Per episode: its canonical title, that title's viewer count and its position.

    The canonical title is the variant with most distinct users (ties: smallest
    title, NULL last), picked with one aggregate as the smallest
    (-users, title is NULL, title). The position is the dense rank of the
    integer episode value within the season, NULL first, so '1' and '01' share
    a position.
    """
    pick = F.min(
        F.struct(
            (-F.col("users_cnt")).alias("neg_users"),
            F.col("episode_display_title").isNull().alias("no_title"),
            F.col("episode_display_title").alias("title"),
        )
    )
    best = variants.groupBy(*p.run_keys, *EPISODE_KEY).agg(pick.alias("w")).select(
        *p.run_keys,
        *EPISODE_KEY,
        F.col("w.title").alias("episode_display_title"),
        (-F.col("w.neg_users")).alias("users_cnt"),
    )
    by_season = Window.partitionBy(*p.run_keys, *SEASON_KEY).orderBy(int_text("episode_number").asc_nulls_first())
    return best.withColumn("episode_seq", F.dense_rank().over(by_season).cast("bigint"))


def canonical_episode_titles(facts: DataFrame, p: RunParams) -> DataFrame:
    """One display title per episode: the variant seen by most distinct users."""
    return episode_labels(facts, p).select(*EPISODE_KEY, "episode_display_title", "users_cnt")


def episode_sequence(facts: DataFrame, p: RunParams) -> DataFrame:
    """Gap-free positions 1, 2, 3... of each season's episodes on the chosen platform."""
    return episode_labels(facts, p).select(*EPISODE_KEY, "episode_seq")


# ---------------------------------------------------------------- season length


def adjusted_length(p: RunParams):
    """N: the initial drop for capped binge releases, otherwise the intended total."""
    intended = int_text("episodes_intended_total")
    drop = int_text("episodes_initial_drop")
    title = F.col("season_display_title")
    exempt = title.isin(list(p.binge_cap_exempt_titles)) if p.binge_cap_exempt_titles else F.lit(False)
    capped = (
        (F.col("release_model") == F.lit("Binge"))
        & drop.isNotNull()
        & intended.isNotNull()
        & (drop != intended)
        & title.isNotNull()
        & ~exempt
    )
    return F.when(F.coalesce(capped, F.lit(False)), drop).otherwise(intended)


# No season has more episodes. Larger totals are typing errors, which ``implausible_season_totals`` lists.
LONGEST_SEASON = 100_000


def season_thresholds_end(p: RunParams):
    """N where a season can have so many episodes, else NULL, so one mistyped total can't flood or stop a report."""
    return F.when(adjusted_length(p) <= LONGEST_SEASON, adjusted_length(p))


def adjusted_season_length(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per (title, release model, drop, intended): the parsed totals and N."""
    return (
        recent_premieres(facts, p)
        .select(*LENGTH_KEY)
        .distinct()
        .select(
            *LENGTH_KEY,
            int_text("episodes_intended_total").alias("intended_n"),
            int_text("episodes_initial_drop").alias("drop_n"),
            adjusted_length(p).alias("episodes_total_adjusted"),
        )
    )


# ---------------------------------------------------------------- availability


def window_episodes(facts: DataFrame, p: RunParams) -> DataFrame:
    """Catalog grain: one row per metadata variant, window and episode text.

    ``available`` is true when any of the episode's rows had its normalized
    date on or before the window end. Every later catalog operator reads this
    small aggregate instead of the facts.
    """
    available = F.col("cohort_window_end_dt") >= normalized_episode_date(p)
    return (
        recent_premieres(facts, p)
        .select(*p.run_keys, *METADATA_KEY, "episode_number", F.coalesce(available, F.lit(False)).alias("avail"))
        .groupBy(*p.run_keys, *METADATA_KEY, "episode_number")
        .agg(F.bool_or("avail").alias("available"))
    )


def _availability_from(episodes: DataFrame, p: RunParams) -> DataFrame:
    ep = int_text("episode_number")
    raw = F.count_distinct(F.when(F.col("available"), F.col("episode_number")))
    n = adjusted_length(p)
    return (
        episodes.groupBy(*p.run_keys, *AVAILABILITY_KEY)
        .agg(
            raw.cast("bigint").alias("episodes_available_raw"),
            F.min(ep).alias("batch_first_episode_number"),
            F.max(ep).alias("batch_final_episode_number"),
            F.get(F.sort_array(F.collect_set(F.when(F.col("available"), ep)), False), 1).alias(
                "batch_penultimate_episode_number"
            ),
        )
        .withColumn("episodes_total_adjusted", n)
        .withColumn(
            "episodes_total_available",
            F.when(
                F.col("episodes_total_adjusted").isNotNull(),
                F.least("episodes_available_raw", "episodes_total_adjusted"),
            ),
        )
    )


def episode_availability(facts: DataFrame, p: RunParams) -> DataFrame:
    """Episodes available by each window's end: raw and capped at N."""
    av = _availability_from(window_episodes(facts, p), p)
    return av.select(
        *AVAILABILITY_KEY, "episodes_available_raw", "episodes_total_adjusted", "episodes_total_available"
    )


def episode_bounds(facts: DataFrame, p: RunParams) -> DataFrame:
    """First and last observed episode value and the second-highest available one."""
    av = _availability_from(window_episodes(facts, p), p)
    return av.select(
        *AVAILABILITY_KEY,
        "batch_first_episode_number",
        "batch_final_episode_number",
        "batch_penultimate_episode_number",
    )


# ---------------------------------------------------------------- thresholds


def _series_from(episodes: DataFrame, p: RunParams) -> DataFrame:
    variants = (
        episodes.filter(int_text("episodes_intended_total") > F.lit(1)).select(*p.run_keys, *METADATA_KEY).distinct()
    )
    av = _availability_from(episodes, p).select(
        *p.run_keys,
        "season_display_title",
        "series_display_title",
        "season_number",
        "days_since_premiere",
        "episodes_total_available",
        "episodes_available_raw",
        "episodes_total_adjusted",
        "batch_first_episode_number",
        "batch_final_episode_number",
        "batch_penultimate_episode_number",
    )
    joined = variants.join(
        av, [*p.run_keys, "season_display_title", "series_display_title", "season_number", "days_since_premiere"], "inner"
    )
    n = F.col("episodes_total_adjusted")
    return (
        joined.filter(n.between(1, LONGEST_SEASON))
        .withColumn("completion_episode_threshold", F.explode(F.sequence(F.lit(1).cast("bigint"), n)))
        .select(*p.run_keys, *THRESHOLD_COLUMNS)
        .distinct()
    )


def _movies_from(episodes: DataFrame, p: RunParams) -> DataFrame:
    intended = F.col("episodes_intended_total")
    is_movie = is_blank(intended) | (int_text(intended) == F.lit(0))
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    return (
        episodes.filter(F.coalesce(is_movie, F.lit(False)))
        .select(*p.run_keys, *METADATA_KEY)
        .distinct()
        .select(
            *p.run_keys,
            *METADATA_KEY,
            zero.alias("episodes_total_available"),
            zero.alias("episodes_available_raw"),
            zero.alias("episodes_total_adjusted"),
            one.alias("batch_first_episode_number"),
            zero.alias("batch_final_episode_number"),
            zero.alias("batch_penultimate_episode_number"),
            one.alias("completion_episode_threshold"),
        )
    )


def series_thresholds(facts: DataFrame, p: RunParams) -> DataFrame:
    """One row per series metadata variant, window and x in 1..N."""
    return _series_from(window_episodes(facts, p), p)


def movie_thresholds(facts: DataFrame, p: RunParams) -> DataFrame:
    """The single threshold row of each movie metadata variant and window."""
    return _movies_from(window_episodes(facts, p), p)


def _label(spine: DataFrame, labels: DataFrame, p: RunParams) -> DataFrame:
    lab = labels.select(
        *[F.col(k).alias(f"l_{k}") for k in p.run_keys],
        F.col("season_display_title").alias("l_title"),
        F.col("series_display_title").alias("l_series"),
        F.coalesce(F.col("season_number"), F.lit("0")).alias("l_season"),
        F.col("episode_seq").alias("l_seq"),
        F.col("episode_number").alias("l_episode_number"),
        F.col("episode_display_title").alias("l_episode_title"),
    )
    cond = (
        (spine["season_display_title"] == lab["l_title"])
        & (spine["series_display_title"] == lab["l_series"])
        & (F.coalesce(spine["season_number"], F.lit("0")) == lab["l_season"])
        & (spine["completion_episode_threshold"] == lab["l_seq"])
    )
    for k in p.run_keys:
        cond = cond & (spine[k] == lab[f"l_{k}"])
    return spine.join(lab, cond, "left").select(
        *p.run_keys,
        *THRESHOLD_COLUMNS,
        F.col("l_episode_number").alias("episode_number"),
        F.col("l_episode_title").alias("episode_title"),
    )


def spine_from(episodes: DataFrame, labels: DataFrame, p: RunParams) -> DataFrame:
    spine = _series_from(episodes, p).unionByName(_movies_from(episodes, p))
    return _label(spine, labels, p)


def threshold_spine(facts: DataFrame, p: RunParams) -> DataFrame:
    """Series and movie thresholds, each labelled with the episode at position x."""
    return spine_from(window_episodes(facts, p), episode_labels(facts, p), p)
