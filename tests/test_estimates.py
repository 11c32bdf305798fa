"""Approximate and learned jobs, checked against exact counts and held-out accuracy."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged, is_finite
from seasonflow.plans import audience
from seasonflow.sources.tables import read_viewing_facts


def test_approx_starters_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = audience.approx_distinct_starters(spark, d)
    facts = read_viewing_facts(spark, d).filter("season_display_title IS NOT NULL AND days_since_premiere IS NOT NULL")
    exact = facts.groupBy("season_display_title", "days_since_premiere").agg(
        F.count_distinct(F.when(engaged(2), F.col("user_id"))).alias("exact")
    )
    rows = est.join(exact, ["season_display_title", "days_since_premiere"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["exact"] is not None and r["approx_starters"] is not None
        if r["exact"] == 0:
            assert r["approx_starters"] == 0
        else:
            assert abs(r["approx_starters"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_have_rank_within_one_percent(spark, data_root):
    d = os.path.join(data_root, "odd")
    est = {r["season_display_title"]: r for r in audience.approx_watch_minutes_quantiles(spark, d).collect()}
    m = F.col("episode_watch_minutes")
    vals = (
        read_viewing_facts(spark, d)
        .filter(F.col("season_display_title").isNotNull() & is_finite(m) & (m >= 0))
        .groupBy("season_display_title")
        .agg(F.collect_list(m).alias("v"))
        .collect()
    )
    assert vals
    for r in vals:
        v = sorted(r["v"])
        e = est[r["season_display_title"]]
        assert e["views"] == len(v)
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            x = e[col]
            assert x in v
            lo = sum(1 for y in v if y < x) / len(v)
            hi = sum(1 for y in v if y <= x) / len(v)
            assert lo - 0.01 <= q <= hi + 0.01


def test_propensity_auc(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = audience.completion_propensity(spark, d)
    rows = scored.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.70


def test_forecast_is_at_least_latest(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = audience.starters_forecast(spark, d).collect()
    assert rows
    for r in rows:
        assert r["latest_days_since_premiere"] < 91
        if r["development_factor"] is not None:
            assert r["forecast_final_starters"] >= r["latest_starters"]  # windows are cumulative
