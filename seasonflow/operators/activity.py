"""What viewers do from window to window: weekly activity, keeping up, and time to finish.

Cohort windows are cumulative: a view shows up again in every later window of
its season. These operators take them apart per viewer, in stages keyed by the
viewer, and pass on counts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged, int_text, safe_ratio
from seasonflow.operators.audience import SEASON, WINDOW, windowed
from seasonflow.operators.engagement import normalized_episode_date, recent_premieres
from seasonflow.params import RunParams
from seasonflow.sources.scratch import deal

#: More minutes than a day has, or than three full views of the episode, are errors.
DAY_MINUTES, FULL_VIEWS = 1440, 3


def plausible_minutes() -> Column:
    """The watch minutes, or NULL where they are missing, not a number, negative or far too many."""
    m, runtime = F.col("episode_watch_minutes"), F.col("episode_runtime_minutes")
    too_many = F.coalesce((runtime > 0) & (m > FULL_VIEWS * runtime), F.lit(False))
    return F.when(~F.isnan(m) & m.between(0, DAY_MINUTES) & ~too_many, m)


def weekly_active_viewers(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per season window: viewers who watched since the window before, by what they did earlier, and the minutes added.

    A viewer's gain is how far the largest minutes of an episode, platform and
    tier rise above those of all earlier windows. Active are viewers with a gain
    whose minutes reach the engagement threshold. Windows in which nobody was
    active are listed with zeros.
    """
    rows = windowed(facts)
    view = [*SEASON, "user_id", "episode_number", "platform_group", "plan_tier"]
    # Dealt by season and viewer once; all steps up to the counts need no other order.
    dealt = rows.select(*view, "days_since_premiere", plausible_minutes().alias("minutes")).filter("minutes IS NOT NULL")
    dealt = deal(dealt, *SEASON, "user_id").groupBy(*view, "days_since_premiere").agg(F.max("minutes").alias("minutes"))
    before = Window.partitionBy(*view).orderBy("days_since_premiere").rowsBetween(Window.unboundedPreceding, -1)
    gain = F.greatest(F.col("minutes") - F.coalesce(F.max("minutes").over(before), F.lit(0.0)), F.lit(0.0))
    gains = dealt.withColumn("gain", gain)
    reached = (F.col("gain") > 0) & (F.col("minutes") >= p.min_threshold_mins)
    viewers = gains.groupBy(*SEASON, "user_id", "days_since_premiere").agg(
        F.bool_or(reached).alias("active"), F.sum("gain").alias("minutes_added")
    )
    earlier = Window.partitionBy(*SEASON, "user_id").orderBy("days_since_premiere").rowsBetween(Window.unboundedPreceding, -1)
    last_active = F.last(F.when(F.col("active"), F.col("days_since_premiere")), ignorenulls=True).over(earlier)
    counts = (
        viewers.withColumn("last_active", last_active)
        .groupBy(*WINDOW, "active", "last_active")
        .agg(F.count(F.lit(1)).alias("viewers"), F.sum("minutes_added").alias("minutes_added"))
    )

    in_order = Window.partitionBy(*SEASON).orderBy("days_since_premiere")
    windows = rows.select(*WINDOW).distinct().withColumn("previous", F.lag("days_since_premiere").over(in_order))

    def viewers_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("active") & condition, F.col("viewers"))), F.lit(0))

    per_window = (
        windows.join(counts, WINDOW, "left")
        .groupBy(*WINDOW)
        .agg(
            viewers_where(F.lit(True)).alias("active_viewers"),
            viewers_where(F.col("last_active").isNull()).alias("new_viewers"),
            viewers_where(F.col("last_active") == F.col("previous")).alias("continuing_viewers"),
            F.coalesce(F.sum("minutes_added"), F.lit(0.0)).alias("minutes_added"),
        )
    )
    active_before = F.coalesce(F.lag("active_viewers").over(in_order), F.lit(0))
    return per_window.select(
        *WINDOW,
        "active_viewers",
        "new_viewers",
        "continuing_viewers",
        F.expr("active_viewers - new_viewers - continuing_viewers").alias("resumed_viewers"),
        (active_before - F.col("continuing_viewers")).alias("lapsed_viewers"),
        "minutes_added",
    )


def caught_up_viewers(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per season window, the starters who have engaged with every available episode, and those one behind.

    An episode is available when some row of it in the window says so. Views of
    other episodes don't count, so a window without an available episode has no
    row. Each viewer is reduced to the set of episodes they engaged with; the
    window's own set has the size of a season and is compared with it.
    """
    number = int_text("episode_number")
    rows = (
        recent_premieres(facts, p)
        .filter(F.col("season_display_title").isNotNull() & F.col("days_since_premiere").isNotNull())
        .filter((int_text("episodes_intended_total") > 1) & number.isNotNull())
    )
    available = F.col("cohort_window_end_dt") >= normalized_episode_date(p)
    offered = rows.groupBy(*WINDOW).agg(F.collect_set(F.when(available, number)).alias("offered"))
    watched = rows.filter(engaged(p.min_threshold_mins)).groupBy(*WINDOW, "user_id").agg(F.collect_set(number).alias("watched"))
    seen = F.size(F.array_intersect("watched", "offered"))
    viewers = watched.join(offered, WINDOW).select(*WINDOW, (F.size("offered") - seen).alias("behind"), seen.alias("seen"))
    counts = (
        viewers.filter("seen > 0")
        .groupBy(*WINDOW)
        .agg(
            F.count(F.lit(1)).alias("starters"),
            F.count_if(F.col("behind") == 0).alias("caught_up"),
            F.count_if(F.col("behind") == 1).alias("one_behind"),
        )
    )
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("starters", "caught_up", "one_behind")}
    return (
        offered.filter(F.size("offered") > 0)
        .select(*WINDOW, F.size("offered").cast("long").alias("available_episodes"))
        .join(counts, WINDOW, "left")
        .select(*WINDOW, "available_episodes", *count.values(), safe_ratio("caught_up", "starters").alias("caught_up_rate"))
    )


def completion_times(facts: DataFrame, p: RunParams) -> DataFrame:
    """Per season and starter: the days from first engagement to finishing, or to the season's last window if they haven't."""
    rows = windowed(facts).filter(int_text("episodes_intended_total") > 1)
    seasons = rows.groupBy(*SEASON).agg(
        F.max(int_text("episodes_intended_total")).alias("intended"),
        F.max("days_since_premiere").alias("last_days"),
        F.min("release_model").alias("release_model"),
    )
    windows = (
        rows.filter(engaged(p.min_threshold_mins))
        .groupBy(*WINDOW, "user_id")
        .agg(F.size(F.collect_set(int_text("episode_number"))).alias("episodes"))
    )
    done = F.when(F.col("episodes") >= F.col("intended"), F.col("days_since_premiere"))
    viewers = windows.join(seasons, SEASON).groupBy(*SEASON, "user_id", "release_model", "last_days")
    return viewers.agg(F.min("days_since_premiere").alias("start"), F.min(done).alias("end")).select(
        *SEASON,
        "user_id",
        "release_model",
        F.col("end").isNotNull().alias("finished"),
        (F.coalesce("end", "last_days") - F.col("start")).alias("duration_days"),
    )


def completion_time_curve(facts: DataFrame, p: RunParams) -> DataFrame:
    """The share of starters who have finished a season after so many days, by release model.

    Viewers whose season is still running, or who stopped, are censored: they
    count as at risk for as long as they were seen (Kaplan-Meier estimate).
    """
    counts = (
        completion_times(facts, p)
        .groupBy("release_model", "duration_days")
        .agg(F.count_if("finished").alias("finished"), F.count_if(~F.col("finished")).alias("censored"))
    )
    # From here on there is one row for each duration that occurs, a handful per model.
    by_duration = Window.partitionBy("release_model").orderBy("duration_days")
    longer = by_duration.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("finished") + F.col("censored")).over(longer))
    stayed = F.product(1 - F.col("finished") / F.col("at_risk")).over(by_duration)
    return at_risk.select(
        "release_model", "duration_days", "at_risk", "finished", "censored", (1 - stayed).alias("finished_share")
    )
