"""Rows that arrive in the fact table between two runs reach every stream. The rows are made up for the test."""

import datetime as dt

from builders import fact, frame
from seasonflow.streaming.landing import land_facts


def test_a_week_lands_in_one_file(spark, tmp_path):
    monday = dt.datetime(2024, 1, 1, 5)
    rows = [fact(user_id=user, loaded_at=monday + dt.timedelta(days=user % 14)) for user in range(200)]
    frame(spark, rows).write.parquet(f"{tmp_path}/data/viewing_facts.parquet")
    landed = spark.read.option("recursiveFileLookup", "true").parquet(land_facts(spark, f"{tmp_path}/data"))
    assert landed.count() == 200 and len(landed.inputFiles()) == 2
