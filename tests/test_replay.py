"""Replayed refreshes against a plain loop that runs each of them in full. All rows are made up for the test."""

import datetime as dt

from builders import fact, frame, movie_g2, weekly_g1
from oracle import normalized
from seasonflow.plans.seasons import scheduled_refresh_replay

day = lambda month, n: dt.date(2024, month, n)
at = lambda month, n: dt.datetime(2024, month, n, 12)
# run_id, run_date, lookback_days, minutes, percent, platform, trigger, requested_at
RUNS = [
    (1, day(2, 1), 40, 2, 75, "PRIMARY_PLATFORM_GROUP", "scheduled", at(2, 1)),
    (2, day(2, 8), 30, 5, 75, "PRIMARY_PLATFORM_GROUP", "scheduled", at(2, 8)),
    (3, day(2, 20), 35, 2, 60, "PRIMARY_PLATFORM_GROUP", "scheduled", at(2, 20)),
]


def views():
    """Three premieres that drop out of the lookback one after another, a season with two of them, and late rows."""
    early = weekly_g1(loaded_at=at(1, 22))
    late = weekly_g1(loaded_at=at(2, 5), user_id=9, days_since_premiere=28)
    second = weekly_g1(loaded_at=at(2, 3), series_premiere_dt=day(1, 12), episode_number="7")
    third = movie_g2(series_premiere_dt=day(1, 25), loaded_at=at(2, 15))
    never = movie_g2(series_premiere_dt=day(1, 25), loaded_at=at(2, 25), user_id=77)
    return early + late + second + third + never + [fact(user_id=1, series_premiere_dt=None)]


def test_tables_of_a_catalog(spark):
    from seasonflow.sources.tables import read_viewing_facts

    facts = frame(spark, weekly_g1())
    spark.sql("CREATE DATABASE IF NOT EXISTS seasons_test")
    facts.select(*facts.columns[::-1]).write.mode("overwrite").saveAsTable("seasons_test.viewing_facts")
    read = read_viewing_facts(spark, "catalog:seasons_test")
    assert read.schema == facts.schema
    assert normalized(read.collect()) == normalized(facts.collect())
    spark.sql("DROP DATABASE seasons_test CASCADE")
