"""Settling disagreements between fact rows by a vote of the viewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settled(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key; each column holds the non-null value that most distinct viewers have seen.

    Ties go to the smallest value; a column without any value is NULL. Columns are
    settled independently of each other. Each viewer is first reduced to the
    values they saw, so repeated rows don't count, and every later step counts
    votes without another look at the viewers.
    """
    kinds = dict(rows.dtypes)
    used = sorted({kinds[c] for c in columns})
    # Values keep their type, since each type has its own order.
    fields = {kind: f"value_{i}" for i, kind in enumerate(used)}

    def ballots(place: int, column: str) -> Column:
        def ballot(value: Column) -> Column:
            typed = [
                (value if kind == kinds[column] else F.lit(None)).cast(kind).alias(field) for kind, field in fields.items()
            ]
            return F.struct(F.lit(place).alias("place"), *typed)

        return F.transform(column, ballot)

    seen = rows.groupBy(*keys, "user_id").agg(*[F.collect_set(c).alias(c) for c in columns])
    cast = seen.select(*keys, "user_id", F.inline_outer(F.concat(*[ballots(i, c) for i, c in enumerate(columns)])))
    votes = cast.groupBy(*keys, "place", *fields.values()).agg(F.count("user_id").alias("votes"))

    def winner(place: int, column: str) -> Column:
        ranked = F.struct(-F.col("votes"), F.col(fields[kinds[column]]).alias("value"))
        return F.min(F.when(F.col("place") == place, ranked)).getField("value").alias(column)

    return votes.groupBy(*keys).agg(*[winner(i, c) for i, c in enumerate(columns)])
