"""The rollup that a series of refreshes leaves behind, without running each of them in full.

Every refresh replaces all published premieres from its cutoff on. So what is
left of a premiere comes from the last refresh that covered it, and the work of
the earlier ones need not be done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.operators.funnel import completion_rollup
from seasonflow.operators.runs import columns_for
from seasonflow.sources.scratch import materialise
from seasonflow.sources.tables import FACT_NAMES, ROLLUP_NAMES

ORIGIN = "refreshed_by_run_id"
_SEASON = ["season_display_title", "series_display_title", "season_key"]


def _keyed(facts: DataFrame) -> DataFrame:
    """The rollup reads a NULL season number as '0' where it matches viewers and episodes."""
    return facts.withColumn("season_key", F.coalesce("season_number", F.lit("0")))


def last_covering_runs(premieres: DataFrame, runs: DataFrame) -> DataFrame:
    """(premiere_date, run_id): for each date the last run, by request, whose cutoff is not after it."""
    latest = F.max(F.struct("requested_at", "run_id")).getField("run_id")
    return premieres.join(runs, F.col("premiere_date") >= F.col("run_cutoff")).groupBy("premiere_date").agg(latest.alias("run_id"))


def facts_for_runs(facts: DataFrame, runs: DataFrame, last: DataFrame) -> DataFrame:
    """Fact rows beside each run that needs them, with the run's parameters.

    A run needs the facts that had landed when it was requested, of the seasons
    that owe it a premiere. A season can have rows under several premiere dates,
    and the run sees all of those it covers, since episodes and availability are
    worked out per season.
    """
    keyed = _keyed(facts)
    seasons = keyed.select(*_SEASON, F.col("series_premiere_dt").alias("premiere_date")).dropna().distinct()
    owing = seasons.join(last, "premiere_date").select(*_SEASON, "run_id").distinct()
    owing = materialise(owing.join(runs, "run_id"), "seasons-by-run")
    covered = (F.col("series_premiere_dt") >= F.col("run_cutoff")) & (F.col("loaded_at") <= F.col("requested_at"))
    run_columns = [c for c in runs.columns if c != "requested_at"]
    return keyed.join(owing, _SEASON).filter(covered).select(*run_columns, *FACT_NAMES)


def replay_refreshes(
    published: DataFrame,
    facts: DataFrame,
    runs: DataFrame,
    binge_cap_exempt_titles: tuple[str, ...] = (),
    air_date_titles: tuple[str, ...] = (),
) -> DataFrame:
    """The published rollup after all ``runs``, in order of request, with the run that added each row.

    ``refreshed_by_run_id`` is NULL for rows that were published before. Such
    rows stay if no run covers their premiere or if they have none.
    """
    runs = runs.select(
        "run_id",
        "requested_at",
        F.date_sub("run_date", F.col("lookback_days").cast("int")).alias("run_cutoff"),
        F.col("min_threshold_mins").alias("run_min_threshold_mins"),
        F.col("finish_pct_threshold").alias("run_finish_pct_threshold"),
        F.col("platform_filter").alias("run_platform_filter"),
    )
    premieres = facts.select(F.col("series_premiere_dt").alias("premiere_date")).dropna().distinct()
    last = materialise(last_covering_runs(premieres, runs), "last-covering-runs")
    tagged = facts_for_runs(facts, runs, last)
    fresh = completion_rollup(tagged, columns_for(binge_cap_exempt_titles, air_date_titles))
    fresh = fresh.join(last, ["premiere_date", "run_id"], "left_semi")
    earliest = runs.agg(F.min("run_cutoff")).first()[0]  # one date
    kept = published
    if earliest is not None:
        kept = published.filter(F.col("premiere_date").isNull() | (F.col("premiere_date") < F.lit(earliest)))
    return kept.select(*ROLLUP_NAMES, F.lit(None).cast("long").alias(ORIGIN)).unionByName(
        fresh.select(*ROLLUP_NAMES, F.col("run_id").alias(ORIGIN))
    )
