"""Predictive jobs: season-completion propensity and week-13 starters forecasts.

Features are built with DataFrame aggregations keyed by viewer; the model is
Spark ML's logistic regression, trained and scored on the cluster.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged, finished, int_text, is_finite
from seasonflow.operators.audience import WINDOW, window_starters, windowed
from seasonflow.params import RunParams
from seasonflow.sources.scratch import materialise

SEASON = ["season_display_title", "series_premiere_dt"]
# Propensity: the window whose viewing forms the features, the fewest windows a
# season needs to count, and the share of seasons (in title order) used for training.
FEATURE_WINDOW_DAYS = 7
MIN_SEASON_WINDOWS = 8
TRAIN_SHARE = 0.8

# Few features and a strong penalty: there are few seasons to learn from.
FEATURES = ["watch_ratio", "share_of_supply", "share_finished", "planned", "log_minutes"]
PENALTY = 0.1


def _season_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(
        F.col("season_display_title").isNotNull()
        & F.col("series_premiere_dt").isNotNull()
        & F.col("days_since_premiere").isNotNull()
    )


def qualifying_seasons(facts: DataFrame) -> DataFrame:
    """Seasons of several episodes with enough windows to show an outcome."""
    return (
        _season_facts(facts)
        .groupBy(*SEASON)
        .agg(
            F.max(int_text("episodes_intended_total")).alias("intended"),
            F.count_distinct("days_since_premiere").alias("windows"),
            F.max("days_since_premiere").alias("latest_days"),
        )
        .filter((F.col("intended") > 1) & (F.col("windows") >= MIN_SEASON_WINDOWS))
    )


def propensity_examples(facts: DataFrame, seasons: DataFrame, p: RunParams) -> DataFrame:
    """One example per (season, viewer engaged in the first window): features and label.

    The features come from rows of the first window alone; only the label looks
    at the latest one.
    """
    rows = _season_facts(facts)
    eng = engaged(p.min_threshold_mins)
    ep = int_text("episode_number")
    m = F.col("episode_watch_minutes")
    first = rows.filter(F.col("days_since_premiere") == FEATURE_WINDOW_DAYS)
    r = F.col("episode_runtime_minutes")
    ratio = F.when(is_finite(m) & is_finite(r) & (r > 0), F.least(F.greatest(m / r, F.lit(0.0)), F.lit(1.5)))
    supply = first.groupBy(*SEASON).agg(
        F.count_distinct(F.when(eng, ep)).alias("supply"), F.max(int_text("episodes_intended_total")).alias("planned")
    )
    feats = first.groupBy(*SEASON, "user_id").agg(
        F.avg(ratio).alias("watch_ratio"),
        F.count_distinct(F.when(eng, ep)).alias("eng_episodes"),
        F.count_if(eng).alias("eng_rows"),
        F.count_distinct(F.when(finished(p.finish_pct_threshold), ep)).alias("fin_episodes"),
        F.sum(F.when(is_finite(m), F.least(F.greatest(m, F.lit(0.0)), F.lit(1440.0)))).alias("minutes"),
    ).filter(F.col("eng_rows") > 0)
    latest = rows.join(
        seasons.select(*SEASON, F.col("latest_days").alias("days_since_premiere")),
        SEASON + ["days_since_premiere"],
        "left_semi",
    )
    outcome = latest.groupBy(*SEASON, "user_id").agg(F.count_distinct(F.when(eng, ep)).alias("final_eps"))
    ex = feats.join(seasons, SEASON).join(supply, SEASON, "left").join(outcome, SEASON + ["user_id"], "left")
    return ex.select(
        *SEASON,
        "user_id",
        (F.coalesce("final_eps", F.lit(0)) >= F.col("intended")).cast("bigint").alias("label"),
        F.coalesce("watch_ratio", F.lit(0.0)).alias("watch_ratio"),
        (F.col("eng_episodes") / F.greatest(F.col("supply"), F.lit(1))).alias("share_of_supply"),
        (F.col("fin_episodes") / F.greatest(F.col("eng_episodes"), F.lit(1))).alias("share_finished"),
        F.coalesce("planned", F.lit(0)).cast("double").alias("planned"),
        F.log1p(F.coalesce("minutes", F.lit(0.0))).alias("log_minutes"),
    )


def completion_propensity(facts: DataFrame, p: RunParams) -> DataFrame:
    """Probability that a first-week viewer engages with every intended episode by the latest window.

    Seasons in title order: the first TRAIN_SHARE (rounded down) train a
    logistic regression, the rest are scored.
    """
    seasons = materialise(qualifying_seasons(facts), "qualifying-seasons")
    ranked = seasons.select(*SEASON, F.row_number().over(Window.orderBy(*SEASON)).alias("season_rank"))
    n_train = math.floor(TRAIN_SHARE * seasons.count())
    ex = materialise(propensity_examples(facts, seasons, p).join(ranked, SEASON), "propensity-examples")
    train = ex.filter(F.col("season_rank") <= n_train)
    test = ex.filter(F.col("season_rank") > n_train)
    if train.isEmpty():
        # Nothing to learn from: every scored viewer gets an uninformed 0.5.
        return test.select(*SEASON, "user_id", "label", F.lit(0.5).alias("probability"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=PENALTY)
    train_v = assembler.transform(train)
    scaler_model = scaler.fit(train_v)
    model = lr.fit(scaler_model.transform(train_v))
    scored = model.transform(scaler_model.transform(assembler.transform(test)))
    return scored.select(
        *SEASON,
        "user_id",
        "label",
        vector_to_array("probability")[1].alias("probability"),
    )


# Forecast horizon: the last cohort window, week 13.
FINAL_WINDOW_DAYS = 91


def starters_forecast(facts: DataFrame, p: RunParams) -> DataFrame:
    """Forecast each in-progress season's week-13 starters from its latest window.

    Growth-curve (chain-ladder) method: for every window length d, the
    completed seasons (those with a week-13 window) give a development factor
    sum(starters at 91) / sum(starters at d); an in-progress season's forecast
    is its latest starters times the factor of its latest window.
    """
    return _grown_to_final(window_starters(facts, p.min_threshold_mins), []).select(
        *SEASON,
        F.col("days_since_premiere").alias("latest_days_since_premiere"),
        F.col("starters").alias("latest_starters"),
        "development_factor",
        F.round(F.col("starters") * F.col("development_factor")).cast("bigint").alias("forecast_final_starters"),
        F.coalesce("seasons_used", F.lit(0)).cast("bigint").alias("seasons_used"),
    )


def _grown_to_final(s: DataFrame, state: list[str]) -> DataFrame:
    """The latest window of each season in progress with its development factor, for each ``state`` of knowledge."""
    latest = s.groupBy(*state, *SEASON).agg(F.max("days_since_premiere").alias("days_since_premiere"))
    final = s.filter(F.col("days_since_premiere") == FINAL_WINDOW_DAYS).select(
        *state, *SEASON, F.col("starters").alias("final_starters")
    )
    factors = (
        s.join(final, state + SEASON)
        .groupBy(*state, "days_since_premiere")
        .agg(
            F.try_divide(F.sum("final_starters"), F.sum("starters")).alias("development_factor"),
            F.count(F.lit(1)).alias("seasons_used"),
        )
    )
    current = s.join(latest, [*state, *SEASON, "days_since_premiere"], "left_semi").filter(
        F.col("days_since_premiere") < FINAL_WINDOW_DAYS
    )
    return current.join(factors, [*state, "days_since_premiere"], "left")


def starters_as_known(facts: DataFrame, runs: DataFrame, min_mins: int) -> DataFrame:
    """Starters per season window as each run could count them, and as the whole table has them (``run_id`` NULL).

    A viewer counts from the first run on that found an engaged view landed. So
    the facts are read and shuffled once, however many runs there are.
    """
    whole = runs.sparkSession.createDataFrame([(None, None)], runs.select("run_id", "requested_at").schema)
    order = Window.orderBy(F.asc_nulls_last("requested_at"), "run_id")
    looks = runs.select("run_id", "requested_at").distinct().unionByName(whole)
    looks = looks.withColumn("look", F.row_number().over(order)).withColumn("previous", F.lag("requested_at").over(order))
    looks = materialise(looks, "looks-at-facts")
    landed_between = (F.col("previous").isNull() | (F.col("loaded_at") > F.col("previous"))) & (
        F.col("requested_at").isNull() | (F.col("loaded_at") <= F.col("requested_at"))
    )
    viewers = (
        windowed(facts)
        .join(looks.drop("run_id"), landed_between)
        .groupBy(*WINDOW, "user_id")
        .agg(F.min("look").alias("seen"), F.min(F.when(engaged(min_mins), F.col("look"))).alias("started"))
    )
    # The window itself is known once any of its rows is, with or without a starter.
    events = F.array(
        F.struct(F.col("seen").alias("since"), F.lit(0).alias("viewers")),
        F.struct(F.col("started").alias("since"), F.lit(1).alias("viewers")),
    )
    new = viewers.select(*WINDOW, F.inline(events)).dropna(subset="since").groupBy(*WINDOW, "since").agg(F.sum("viewers").alias("new"))
    known = new.join(looks.select("run_id", "look"), F.col("since") <= F.col("look"))
    return known.groupBy("run_id", *WINDOW).agg(F.sum("new").alias("starters"))


def starters_forecast_backtest(facts: DataFrame, runs: DataFrame, p: RunParams) -> DataFrame:
    """The week-13 forecasts that each run would have made, beside the starters that came.

    A run knows only the facts landed when it was requested; its forecast of a
    season, and the growth of others that it rests on, come from these alone. Only
    seasons that have reached week 13 by now are listed. The forecast is NULL if no
    completed season showed the growth from that window on.
    """
    known = materialise(starters_as_known(facts, runs, p.min_threshold_mins), "starters-as-known")
    actual = known.filter(F.col("run_id").isNull() & (F.col("days_since_premiere") == FINAL_WINDOW_DAYS))
    forecasts = _grown_to_final(known.filter("run_id is not null"), ["run_id"]).select(
        "run_id",
        *SEASON,
        F.floor(F.col("days_since_premiere") / 7).alias("weeks_observed"),
        (F.col("starters") * F.col("development_factor")).alias("starters_forecast"),
    )
    return forecasts.join(actual.select(*SEASON, F.col("starters").alias("starters_actual")), SEASON).select(
        "run_id",
        *SEASON,
        "weeks_observed",
        "starters_forecast",
        "starters_actual",
        (F.try_divide("starters_forecast", "starters_actual") - 1).alias("relative_error"),
    )
