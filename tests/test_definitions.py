"""The completion jobs against their definitions in plain Python, and hand-worked cases."""

import datetime as dt
import os
import random

import by_hand
import pytest
from builders import fact, frame
from oracle import normalized
from pyspark.sql import functions as F

from seasonflow.operators import audience, engagement, models, quality
from seasonflow.params import RunParams
from seasonflow.plans import completion
from seasonflow.sources.tables import FACT_NAMES, REFRESH_RUNS_SCHEMA, latest_scheduled_params, read_viewing_facts

P = RunParams(run_date=dt.date(2024, 2, 1))


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [r.asDict() for r in read_viewing_facts(spark, folder).collect()]
    return folder, rows, latest_scheduled_params(spark, folder)


@pytest.mark.parametrize(
    ("job", "changes"),
    [
        ("completion_rollup", {}),
        ("completion_rollup_pct90", {"finish_pct_threshold": 90}),
        ("completion_rollup_min10", {"min_threshold_mins": 10}),
        ("completion_rollup_short_lookback", {"lookback_days": 28}),
    ],
)
def test_rollup(spark, small, job, changes):
    folder, rows, p = small
    expected = by_hand.completion_rollup(rows, p.replace(**changes))
    assert normalized(getattr(completion, job)(spark, folder).collect()) == normalized(r.values() for r in expected)


def test_row_level_jobs(spark, small):
    folder, rows, p = small
    facts = read_viewing_facts(spark, folder)
    for job, value in (
        (engagement.recent_premieres, None),
        (engagement.normalize_episode_dates, by_hand.watchable_from),
        (engagement.flag_engaged, lambda r, p: int(by_hand.engaged(r, p))),
        (engagement.flag_finished, lambda r, p: int(by_hand.finished(r, p))),
    ):
        expected = [(*(r[n] for n in FACT_NAMES), *([value(r, p)] if value else [])) for r in by_hand.recent(rows, p)]
        assert normalized(job(facts, p).collect()) == normalized(expected), job.__name__


def test_phantom_views(spark, small):
    folder, rows, p = small
    early = {}
    for r in by_hand.recent(rows, p):
        day = by_hand.watchable_from(r, p)
        if by_hand.engaged(r, p) and day and day > r["cohort_window_end_dt"]:
            early.setdefault((r["season_display_title"], r["days_since_premiere"]), []).append(r["user_id"])
    got = quality.phantom_episode_views(read_viewing_facts(spark, folder), p).collect()
    assert normalized(got) == normalized((*k, len(v), len(set(v))) for k, v in early.items())


def _season(title, starters):
    """Rows of a made-up season with the given number of starters by window length."""
    return [
        {"season_display_title": title, "series_display_title": title, "user_id": u, "days_since_premiere": days, "episode_watch_minutes": 9.0}
        for days, users in starters.items()
        for u in range(users)
    ]


def test_starters_forecast(spark):
    seasons = _season("DONE A", {7: 10, 14: 20, 91: 40}) + _season("DONE B", {7: 10, 14: 20, 91: 20})
    rows = [fact(**r) for r in seasons + _season("NEW", {7: 6, 14: 8})]
    (new,) = models.starters_forecast(frame(spark, rows), P).collect()
    assert (new.latest_starters, new.development_factor, new.forecast_final_starters, new.seasons_used) == (8, 1.5, 12, 2)
    # Completed seasons that nobody had started by that window give no factor.
    late = [fact(**r | {"episode_watch_minutes": 0.0 if r["days_since_premiere"] == 14 else 9.0}) for r in _season("DONE A", {14: 3, 91: 4})]
    (new,) = models.starters_forecast(frame(spark, late + rows[-14:]), P).collect()
    assert new.forecast_final_starters is None


def test_backtest_equals_forecasting_from_the_facts_landed_by_each_run(spark):
    """Random made-up seasons, whose windows land late, twice or without a starter."""
    rnd, start = random.Random(4), dt.datetime(2024, 1, 1)
    rows = []
    for season in range(8):
        for days in (7, 14, 91) if season else (7, 91):
            for user in range(rnd.randint(1, 6)):
                view = {"season_display_title": f"S{season}", "user_id": user, "days_since_premiere": days}
                for _ in range(rnd.randint(1, 3)):
                    landed = start + dt.timedelta(days=season * 9 + days + rnd.randint(0, 9))
                    rows.append(fact(**view, episode_watch_minutes=rnd.choice([0.0, 9.0, None]), loaded_at=landed))
    rows += rows[:5] + [fact(season_display_title=None, user_id=1), fact(season_display_title="NEW", user_id=1, episode_watch_minutes=9.0)]
    facts = frame(spark, rows)
    requested = [rows[20][-1]]  # a run at the very moment of a landing still sees it
    requested += [start + dt.timedelta(days=n) for n in (0, 40, 100, 120, 120, 140, 900)]
    runs = [(i, t.date(), 90, 2, 75, "P", "scheduled", t) for i, t in enumerate(requested)]
    got = models.starters_forecast_backtest(facts, spark.createDataFrame(runs, REFRESH_RUNS_SCHEMA), P).collect()

    actual = {
        r.season_display_title: r.starters
        for r in audience.window_starters(facts, P.min_threshold_mins).filter("days_since_premiere = 91").collect()
    }
    expected = {}
    for i, t in enumerate(requested):
        for r in models.starters_forecast(facts.filter(F.col("loaded_at") <= F.lit(t)), P).collect():
            if (title := r.season_display_title) in actual:
                forecast = None if r.development_factor is None else r.latest_starters * r.development_factor
                error = None if forecast is None or not actual[title] else forecast / actual[title] - 1
                expected[i, title] = (r.latest_days_since_premiere // 7, forecast, actual[title], error)
    assert {(r.run_id, r.season_display_title): tuple(r)[3:] for r in got} == expected
    assert len(got) == len(expected) > 10
    assert any(v[1] for v in expected.values()) and any(v[1] is None for v in expected.values())


def test_features_ignore_later_windows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    facts, p = read_viewing_facts(spark, folder), latest_scheduled_params(spark, folder)
    later = F.col("days_since_premiere") > models.FEATURE_WINDOW_DAYS
    changed = facts.withColumn("episode_watch_minutes", F.when(later, 0.0).otherwise(F.col("episode_watch_minutes")))
    changed = changed.withColumn("release_model", F.when(later, "Batch").otherwise(F.col("release_model")))
    seasons = models.qualifying_seasons(facts).cache()
    before, after = (models.propensity_examples(f, seasons, p).drop("label").collect() for f in (facts, changed))
    assert normalized(before) == normalized(after)
