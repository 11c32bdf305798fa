"""Validation and data-quality operators over viewing facts.

Every check is one scan with a partial aggregate, or a grouping whose key is
the full row or the viewer grain, so none concentrates a hot season in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged, int_text, is_blank
from seasonflow.operators.catalog import LONGEST_SEASON
from seasonflow.operators.engagement import normalize_episode_dates
from seasonflow.params import RunParams
from seasonflow.sources.tables import FACT_NAMES

# Columns a fact row needs to reach any rollup, in the order they are checked.
REQUIRED_COLUMNS = [
    "season_display_title",
    "series_display_title",
    "series_premiere_dt",
    "days_since_premiere",
    "user_id",
]


def missing_reason() -> Column:
    """'missing_<column>' for the first required column that is NULL, else NULL."""
    expr = None
    for c in REQUIRED_COLUMNS:
        expr = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) if expr is None else expr.when(
            F.col(c).isNull(), F.lit(f"missing_{c}")
        )
    return expr


def valid_facts(facts: DataFrame) -> DataFrame:
    """Rows that can reach a rollup, all 23 columns unchanged, repeats kept."""
    return facts.filter(missing_reason().isNull()).select(*FACT_NAMES)


def quarantined_facts(facts: DataFrame) -> DataFrame:
    """Rows that cannot reach any rollup, with the reason."""
    return facts.select(*FACT_NAMES, missing_reason().alias("reason")).filter(F.col("reason").isNotNull())


# Data-quality rules, each a predicate over one fact row; NULL breaks nothing
# unless the rule is about NULL.
def quality_rules() -> list[tuple[str, Column]]:
    minutes = F.col("episode_watch_minutes")
    runtime = F.col("episode_runtime_minutes")
    premiere = F.col("series_premiere_dt")
    days = F.col("days_since_premiere")
    intended = F.col("episodes_intended_total")
    return [
        (
            "missing_key",
            F.col("season_display_title").isNull()
            | F.col("series_display_title").isNull()
            | premiere.isNull()
            | days.isNull(),
        ),
        ("missing_user", F.col("user_id").isNull()),
        ("bad_minutes", minutes.isNull() | F.isnan(minutes) | (minutes < 0)),
        ("no_runtime", runtime.isNull() | (runtime <= 0)),
        ("bad_episode_number", F.col("episode_number").isNotNull() & int_text("episode_number").isNull()),
        ("bad_intended_total", intended.isNull() | (int_text(intended).isNull() & ~is_blank(intended))),
        ("week_mismatch", days != F.col("cohort_week") * 7),
        (
            "window_end_mismatch",
            F.col("cohort_window_end_dt") != F.date_add(premiere, (days - 1).try_cast("int")),
        ),
        ("available_before_premiere", F.col("episode_available_dt") < premiere),
    ]


def data_quality_summary(facts: DataFrame) -> DataFrame:
    """One row per rule, always all of them, with the number of rows breaking it."""
    rules = quality_rules()
    counts = facts.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violating_rows)")


def duplicate_fact_rows(facts: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical content (NULL = NULL, NaN = NaN)."""
    return (
        facts.groupBy(*FACT_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def dedup_fact_deliveries(facts: DataFrame) -> DataFrame:
    """One row per delivery group (all columns but loaded_at), at its earliest load time."""
    content = [c for c in FACT_NAMES if c != "loaded_at"]
    return facts.groupBy(*content).agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("deliveries")
    )


GRAIN_KEY = [
    "season_display_title",
    "series_display_title",
    "season_number",
    "episode_number",
    "user_id",
    "days_since_premiere",
    "platform_group",
    "plan_tier",
]


def grain_conflicts(facts: DataFrame) -> DataFrame:
    """Viewer-episode-window-segment keys carrying more than one row."""
    return (
        facts.groupBy(*GRAIN_KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("episode_watch_minutes").alias("distinct_minutes"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("row_count") >= 2)
    )


def conflicting_season_metadata(facts: DataFrame) -> DataFrame:
    """Season windows whose rows disagree on metadata (NULL is a value)."""
    key = ["season_display_title", "series_display_title", "season_number", "days_since_premiere"]
    variant = [
        "genre",
        "release_model",
        "is_original",
        "episodes_initial_drop",
        "episodes_intended_total",
        "cohort_week",
        "series_premiere_dt",
    ]
    return (
        facts.filter(F.col("season_display_title").isNotNull())
        .select(*key, *variant)
        .distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") >= 2)
    )


def episode_title_variants(facts: DataFrame) -> DataFrame:
    """Episodes shown under more than one display title, with every variant."""
    key = ["season_display_title", "series_display_title", "season_number", "episode_number"]
    return (
        facts.filter(F.col("episode_display_title").isNotNull())
        .select(*key, "episode_display_title")
        .distinct()
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_list("episode_display_title")).alias("titles"),
        )
        .filter(F.col("variants") >= 2)
    )


# The plain decimal form of a non-negative integer.
_CANONICAL_INT = r"^(0|[1-9][0-9]*)\z"


def unparseable_episode_numbers(facts: DataFrame) -> DataFrame:
    """Episode numbers that are missing, not integers, or not written canonically."""
    ep = F.col("episode_number")
    issue = (
        F.when(ep.isNull(), F.lit("missing"))
        .when(int_text(ep).isNull(), F.lit("not_integer"))
        .when(~ep.rlike(_CANONICAL_INT), F.lit("non_canonical"))
    )
    return (
        facts.select("season_display_title", "episode_number", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
        .groupBy("season_display_title", "episode_number", "issue")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def implausible_season_totals(facts: DataFrame) -> DataFrame:
    """Planned totals and initial drops that no season can have; rows with them set no thresholds."""
    totals = ["episodes_intended_total", "episodes_initial_drop"]
    return (
        facts.filter(F.greatest(*[int_text(c) for c in totals]) > LONGEST_SEASON)
        .groupBy("season_display_title", *totals)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def phantom_episode_views(facts: DataFrame, p: RunParams) -> DataFrame:
    """Engaged views of episodes not yet available by the window's end."""
    rows = normalize_episode_dates(facts, p).filter(
        engaged(p.min_threshold_mins) & (F.col("normalized_episode_dt") > F.col("cohort_window_end_dt"))
    )
    return rows.groupBy("season_display_title", "days_since_premiere").agg(
        F.count(F.lit(1)).alias("phantom_rows"), F.count_distinct("user_id").alias("phantom_viewers")
    )


# Rows land the night after their window closes; later than this is late.
ON_TIME_DAYS = 1


def late_arriving_facts(facts: DataFrame) -> DataFrame:
    """Rows that landed later than the night after their window closed, per season window."""
    days_late = F.datediff(F.to_date("loaded_at"), F.col("cohort_window_end_dt"))
    late = days_late > F.lit(ON_TIME_DAYS)
    return (
        facts.groupBy("season_display_title", "days_since_premiere")
        .agg(
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, days_late)).cast("bigint").alias("max_days_late"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .filter(F.col("late_rows") > 0)
    )


# Plausibility limits of watch minutes: a day, and three runtimes.
MAX_MINUTES_PER_DAY = 1440
MAX_RUNTIME_MULTIPLE = 3


def invalid_watch_minutes(facts: DataFrame) -> DataFrame:
    """Rows whose watch minutes are missing, NaN, negative or implausibly large, per season and issue."""
    m, r = F.col("episode_watch_minutes"), F.col("episode_runtime_minutes")
    issue = (
        F.when(m.isNull(), F.lit("null"))
        .when(F.isnan(m), F.lit("nan"))
        .when(m < 0, F.lit("negative"))
        .when(m > MAX_MINUTES_PER_DAY, F.lit("over_day"))
        .when((r > 0) & ~F.isnan(r) & (m > r * MAX_RUNTIME_MULTIPLE), F.lit("over_runtime"))
    )
    return (
        facts.select("season_display_title", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
        .groupBy("season_display_title", "issue")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def episode_number_gaps(facts: DataFrame) -> DataFrame:
    """Seasons whose integer episode numbers have gaps or one value written two ways."""
    key = ["season_display_title", "series_display_title", "season_number"]
    texts = (
        facts.filter(F.col("season_display_title").isNotNull() & int_text("episode_number").isNotNull())
        .select(*key, "episode_number")
        .distinct()
        .withColumn("v", int_text("episode_number"))
    )
    return (
        texts.groupBy(*key)
        .agg(
            F.min("v").alias("first_episode"),
            F.max("v").alias("last_episode"),
            F.count_distinct("v").alias("distinct_values"),
            F.count(F.lit(1)).alias("distinct_texts"),
        )
        .filter(
            # A span too wide for 64 bits has gaps for certain.
            F.coalesce(F.try_subtract("last_episode", "first_episode") >= F.col("distinct_values"), F.lit(True))
            | (F.col("distinct_texts") > F.col("distinct_values"))
        )
    )


def unmatched_title_rules(rules: DataFrame, facts: DataFrame) -> DataFrame:
    """Title rules naming no title present in the facts, flagging near misses."""
    norm = F.lower(F.trim(F.col("season_display_title")))
    titles = facts.select("season_display_title").filter(F.col("season_display_title").isNotNull()).distinct()
    close = titles.select(norm.alias("norm")).distinct().withColumn("close_match", F.lit(True))
    unmatched = (
        rules.select("season_display_title", "rule")
        .distinct()
        .join(titles, "season_display_title", "left_anti")
        .withColumn("norm", norm)
    )
    return unmatched.join(close, "norm", "left").select(
        "season_display_title", "rule", F.coalesce("close_match", F.lit(False)).alias("close_match")
    )
