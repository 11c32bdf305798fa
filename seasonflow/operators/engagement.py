"""Row-level engagement operators: lookback filter, availability date, flags.

None of these shuffles; they are projections and filters over the fact scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.functions.expressions import as_flag, engaged, finished, int_text
from seasonflow.params import RunParams
from seasonflow.sources.scratch import deal, materialise

SEASON_KEY = ["season_display_title", "series_display_title", "season_number"]


def recent_premieres(facts: DataFrame, p: RunParams) -> DataFrame:
    """Fact rows of titles that premiered on or after the cutoff (no upper bound).

    The predicate is a plain comparison with a literal date, so it reaches the
    Parquet scan as a pushed filter and prunes row groups.
    """
    return facts.filter(F.col("series_premiere_dt") >= F.lit(p.cutoff))


# The first and last date that exist, 0001-01-01 and 9999-12-31, in days from 1970-01-01.
FIRST_DATE, LAST_DATE = -719162, 2932896


def normalized_episode_date(p: RunParams):
    """The date an episode counts as available, by five ordered rules.

    1. the title is an air-date title: the air date, even if NULL;
    2. a release model other than 'Weekly': the premiere;
    3. no usable available date but an air date: the air date;
    4. no air date: premiere + 7 x (episode - initial drop) days, if there is such a date;
    5. otherwise the available date.
    A NULL condition falls through to the next rule.
    """
    premiere = F.col("series_premiere_dt")
    air = F.col("episode_air_dt")
    avail = F.col("episode_available_dt")
    title = F.col("season_display_title")
    later_episodes = F.try_subtract(int_text("episode_number"), int_text("episodes_initial_drop"))
    offset_days = F.try_multiply(later_episodes, F.lit(7))
    day = F.try_add(F.unix_date(premiere).cast("long"), offset_days)
    rule4 = F.date_from_unix_date(F.when(day.between(FIRST_DATE, LAST_DATE), day).cast("int"))
    in_air_list = title.isin(list(p.air_date_titles)) if p.air_date_titles else F.lit(False)
    return (
        F.when(in_air_list, air)
        .when(F.col("release_model") != F.lit("Weekly"), premiere)
        .when((avail.isNull() | (avail < premiere)) & air.isNotNull(), air)
        .when(air.isNull(), rule4)
        .otherwise(avail)
    )


def normalize_episode_dates(facts: DataFrame, p: RunParams) -> DataFrame:
    """In-lookback fact rows plus ``normalized_episode_dt``."""
    return recent_premieres(facts, p).withColumn("normalized_episode_dt", normalized_episode_date(p))


def flag_engaged(facts: DataFrame, p: RunParams) -> DataFrame:
    """In-lookback fact rows plus ``ep_threshold_met`` (0/1)."""
    return recent_premieres(facts, p).withColumn(
        "ep_threshold_met", as_flag(engaged(p.min_threshold_mins))
    )


def flag_finished(facts: DataFrame, p: RunParams) -> DataFrame:
    """In-lookback fact rows plus ``ep_pct_threshold_met`` (0/1)."""
    return recent_premieres(facts, p).withColumn(
        "ep_pct_threshold_met", as_flag(finished(p.finish_pct_threshold))
    )


VIEWER_KEY = [
    "season_display_title",
    "series_premiere_dt",
    "series_display_title",
    "season_number",
    "days_since_premiere",
    "cohort_week",
    "cohort_window_end_dt",
    "user_id",
    "plan_tier",
    "platform_group",
]


def viewer_histories(facts: DataFrame, p: RunParams) -> DataFrame:
    """One row per viewer and cohort window with the episodes they touched.

    ``history`` holds one (episode_number, engaged, finished) element per fact
    row, duplicates included, sorted. The grouping key includes the user, so
    even a season holding a third of all rows spreads over many tasks.
    """
    rows = recent_premieres(facts, p).select(
        *VIEWER_KEY,
        F.struct(
            F.col("episode_number").alias("episode_number"),
            as_flag(engaged(p.min_threshold_mins)).alias("engaged"),
            as_flag(finished(p.finish_pct_threshold)).alias("finished"),
        ).alias("h"),
    )
    return rows.groupBy(*VIEWER_KEY).agg(F.sort_array(F.collect_list("h")).alias("history"))


# Key of the compact viewer summaries used by the rollup. The season number is
# coalesced to '0' because the rollup matches viewers to thresholds that way,
# so a viewer's NULL-season and '0'-season rows form one history.
SUMMARY_KEY = [
    "season_display_title",
    "series_display_title",
    "season_key",
    "series_premiere_dt",
    "days_since_premiere",
    "cohort_week",
    "cohort_window_end_dt",
    "user_id",
    "plan_tier",
    "platform_group",
]

#: A window's viewers lie together, so their counts are complete before they are sent on. A window with more
#: rows than this is dealt out in shares of about so many, however large it grows.
ROWS_PER_SHARE = 50_000
WINDOW = ["season_display_title", "series_display_title", "season_key", "days_since_premiere"]
#: What viewers are dealt by, and matched to thresholds by.
WINDOW_SHARE = [*WINDOW, "share"]
#: By these a window's viewers are counted separately.
SEGMENT = ["series_premiere_dt", "cohort_week", "platform_group", "plan_tier"]


def _rows_of_windows(facts: DataFrame, p: RunParams) -> DataFrame:
    """In-lookback fact rows that can match a threshold, with the season number that they match by."""
    return (
        recent_premieres(facts, p)
        .filter(
            F.col("season_display_title").isNotNull()
            & F.col("series_display_title").isNotNull()
            & F.col("days_since_premiere").isNotNull()
        )
        .withColumn("season_key", F.coalesce(F.col("season_number"), F.lit("0")))
    )


def window_sizes(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per window its number of rows, about how many segments it has, and in how many shares its viewers are dealt out."""
    segments = F.approx_count_distinct(F.struct(*SEGMENT)).alias("segments")
    sizes = _rows_of_windows(facts, p).groupBy(*p.run_keys, *WINDOW).agg(F.count(F.lit(1)).alias("n_rows"), segments)
    shares = F.floor(F.col("n_rows") / F.lit(ROWS_PER_SHARE)) + F.lit(1)
    return materialise(sizes.withColumn("shares", shares), "window-sizes")


def with_shares(rows: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of windows with their window's number of ``shares``. Only the few large windows are looked up."""
    large = sizes.filter(F.col("shares") > F.lit(1)).select(*keys, *WINDOW, "shares")
    return rows.join(F.broadcast(large), [*keys, *WINDOW], "left").withColumn("shares", F.coalesce("shares", F.lit(1).cast("long")))


def viewer_summaries(facts: DataFrame, p: RunParams, sizes: DataFrame | None = None) -> DataFrame:
    """Per viewer and cohort window, what the completion flags need.

    engaged_rows: number of engaged rows (duplicates count, as in the rollup).
    engaged_eps: integer episode values of engaged rows, one per row, sorted.
    finished_eps: distinct integer episode values of finished rows.
    Rows whose key columns are NULL can never match a threshold and are dropped
    before the shuffle. The table is dealt by ``WINDOW_SHARE``, with the shares
    that ``sizes`` gives each window.
    """
    ep = int_text("episode_number")
    eng = engaged(p.min_threshold_mins)
    fin = finished(p.finish_pct_threshold)
    sizes = sizes or window_sizes(facts, p)
    views = with_shares(_rows_of_windows(facts, p), sizes, p.run_keys).select(
        *p.run_keys,
        "season_display_title",
        "series_display_title",
        "season_key",
        "series_premiere_dt",
        "days_since_premiere",
        "cohort_week",
        "cohort_window_end_dt",
        "user_id",
        "plan_tier",
        "platform_group",
        eng.alias("eng"),
        F.when(eng, ep).alias("eng_ep"),
        F.when(fin, ep).alias("fin_ep"),
        F.pmod(F.xxhash64("user_id"), F.col("shares")).alias("share"),
    )
    n_rows = sizes.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    return (
        deal(views, *p.run_keys, *WINDOW_SHARE, count=n_rows)
        .groupBy(*p.run_keys, *SUMMARY_KEY, "share")
        .agg(
            F.count_if(F.col("eng")).alias("engaged_rows"),
            F.sort_array(F.collect_list("eng_ep")).alias("engaged_eps"),
            F.collect_set("fin_ep").alias("finished_eps"),
        )
    )
