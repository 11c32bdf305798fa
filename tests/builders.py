"""Small hand-built fact tables for golden and edge tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from seasonflow.sources.tables import FACT_NAMES, FACT_SCHEMA

D = dt.date


def fact(**kw):
    base = {n: None for n in FACT_NAMES}
    base.update(
        platform_group="PRIMARY_PLATFORM_GROUP",
        plan_tier="premium",
        genre="Drama",
        is_original=True,
        series_premiere_dt=D(2024, 1, 1),
        days_since_premiere=21,
        cohort_week=3,
        cohort_window_end_dt=D(2024, 1, 21),
        episode_runtime_minutes=40.0,
        episode_watch_75pct_flag=0,
        loaded_at=dt.datetime(2024, 1, 22, 3, 0, 0),
    )
    base.update(kw)
    return tuple(base[n] for n in FACT_NAMES)


def frame(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def weekly_g1(extra=None, **over):
    """Golden case G1: a weekly season of four episodes, one 21-day window."""
    airs = [D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 15), D(2024, 1, 22)]
    minutes = {
        1: [40, 40, 40, None],
        2: [30, 2, None, None],
        3: [None, 10, 35, None],
        4: [1, None, None, None],
        5: [40, 40, 40, 40],
    }
    rows = []
    for user, per_ep in minutes.items():
        for i, m in enumerate(per_ep):
            if m is None:
                continue
            kw = dict(
                season_display_title="G1 S1",
                series_display_title="G1",
                season_number="1",
                episode_number=str(i + 1),
                episode_display_title=f"Episode {i + 1}",
                user_id=user,
                release_model="Weekly",
                episodes_intended_total="4",
                episodes_initial_drop="1",
                episode_air_dt=airs[i],
                episode_available_dt=airs[i],
                episode_watch_minutes=float(m),
            )
            kw.update(over)
            rows.append(fact(**kw))
    return rows + (extra or [])


def movie_g2(**over):
    """Golden case G2: a movie watched by three users."""
    rows = []
    for user, m in {1: 36, 2: 10, 3: 1}.items():
        kw = dict(
            season_display_title="G2",
            series_display_title="G2",
            season_number=None,
            episode_number="1",
            episode_display_title="G2",
            user_id=user,
            release_model="Movie",
            episodes_intended_total="0",
            episodes_initial_drop="0",
            episode_air_dt=D(2024, 1, 1),
            episode_available_dt=D(2024, 1, 1),
            episode_watch_minutes=float(m),
        )
        kw.update(over)
        rows.append(fact(**kw))
    return rows


def binge_g3():
    """Golden case G3: a binge season of six intended episodes, two dropped at launch (capped)."""
    minutes = {1: [40, 40, None], 2: [40, 40, 40], 3: [40, None, None]}
    rows = []
    for user, per_ep in minutes.items():
        for i, m in enumerate(per_ep):
            if m is None:
                continue
            rows.append(
                fact(
                    season_display_title="G3 S1",
                    series_display_title="G3",
                    season_number="1",
                    episode_number=str(i + 1),
                    episode_display_title=f"Episode {i + 1}",
                    user_id=user,
                    release_model="Binge",
                    episodes_intended_total="6",
                    episodes_initial_drop="2",
                    episode_air_dt=D(2024, 1, 1),
                    episode_available_dt=D(2024, 1, 1),
                    episode_watch_minutes=float(m),
                )
            )
    return rows
