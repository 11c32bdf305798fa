"""What is known about each season: a catalog, and how its metadata changed over time.

Title metadata is repeated on every fact row, and the rows disagree. Both
operators settle each value by a vote of the viewers whose rows carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.expressions import int_text
from seasonflow.operators.audience import null_safe_join
from seasonflow.operators.engagement import SEASON_KEY
from seasonflow.operators.votes import settled

SEASON_METADATA = [
    "series_premiere_dt",
    "genre",
    "is_original",
    "release_model",
    "episodes_intended_total",
    "episodes_initial_drop",
]
EPISODE_METADATA = ["episode_display_title", "episode_air_dt", "episode_available_dt", "episode_runtime_minutes"]


def _named(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("season_display_title").isNotNull() & F.col("series_display_title").isNotNull())


def season_catalog(facts: DataFrame) -> DataFrame:
    """One record per season with its settled metadata and the list of its episodes, by number.

    Rows without a season or series title belong to no season; a NULL season
    number is a number of its own. Episodes are told apart by their integer
    number. Rows without one only count for the season's own metadata, and a
    season with no other rows has an empty list. Runtimes that are not positive
    numbers have no vote.
    """
    rows = _named(facts)
    runtime = F.col("episode_runtime_minutes")
    numbered = rows.withColumns(
        {
            "episode_number": int_text("episode_number"),
            "episode_runtime_minutes": F.when((runtime > 0) & ~F.isnan(runtime), runtime),
        }
    ).filter(F.col("episode_number").isNotNull())
    episodes = settled(numbered, [*SEASON_KEY, "episode_number"], EPISODE_METADATA)
    episode = F.struct("episode_number", *EPISODE_METADATA)
    lists = episodes.groupBy(*SEASON_KEY).agg(F.sort_array(F.collect_list(episode)).alias("listed"))
    none = F.array().cast(lists.schema["listed"].dataType)
    return null_safe_join(settled(rows, SEASON_KEY, SEASON_METADATA), lists, SEASON_KEY, "left").select(
        *SEASON_KEY, *SEASON_METADATA, F.coalesce("listed", none).alias("episodes")
    )


def metadata_by_date(facts: DataFrame) -> DataFrame:
    """Each season's metadata on every date on which rows of it landed, with the number of its version.

    A value that no row of a date carries stays as it was. Any change, also from
    NULL, begins a new version; versions count from 1.
    """
    rows = _named(facts).withColumn("landed_on", F.to_date("loaded_at"))
    key = [*SEASON_KEY, "landed_on"]
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("fact_rows"))
    by_date = Window.partitionBy(*SEASON_KEY).orderBy("landed_on")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = null_safe_join(settled(rows, key, SEASON_METADATA), counts, key).select(
        *key, "fact_rows", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in SEASON_METADATA]
    )
    now = F.struct(*SEASON_METADATA)
    changed = dated.withColumn("changed", ~now.eqNullSafe(F.lag(now).over(by_date)))
    return changed.withColumn("version", F.sum(F.col("changed").cast("long")).over(so_far)).drop("changed")


def metadata_history(by_date: DataFrame) -> DataFrame:
    """The versions of ``metadata_by_date`` with the dates between which each was valid."""
    versions = by_date.groupBy(*SEASON_KEY, "version", *SEASON_METADATA).agg(
        F.min("landed_on").alias("valid_from"), F.sum("fact_rows").alias("fact_rows")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*SEASON_KEY).orderBy("version"))
    return versions.select(
        *SEASON_KEY, "version", "valid_from", F.date_sub(following, 1).alias("valid_to"), *SEASON_METADATA, "fact_rows"
    )


def facts_as_landed(facts: DataFrame, by_date: DataFrame) -> DataFrame:
    """The fact rows with the metadata valid when they landed, and its version.

    A fact's landing date is one of its season's dates, so this is an equality
    join with a table of catalog size. Rows of no season keep what they carry.
    """
    key = [*SEASON_KEY, "landed_on"]
    valid = by_date.select(*key, F.col("version").alias("metadata_version"), F.struct(*SEASON_METADATA).alias("valid"))
    joined = null_safe_join(facts.withColumn("landed_on", F.to_date("loaded_at")), valid, key, "left")
    known = F.col("metadata_version").isNotNull()
    columns = [
        F.when(known, F.col("valid").getField(c)).otherwise(F.col(c)).alias(c) if c in SEASON_METADATA else F.col(c)
        for c in facts.columns
    ]
    return joined.select(*columns, "metadata_version")
