"""Jobs on seasons, against plain Python over small tables. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import by_hand
import pytest
from builders import fact, frame
from oracle import normalized

from seasonflow.operators import activity, season_records, summary
from seasonflow.operators.votes import settled
from seasonflow.params import RunParams
from seasonflow.sources.tables import FACT_NAMES

P = RunParams(run_date=dt.date(2024, 2, 1))
PREMIERE = dt.date(2024, 1, 1)


def view(user, days, episode="1", minutes=30.0, **more):
    base = dict(
        season_display_title="RIVER S1",
        series_display_title="RIVER",
        season_number="1",
        episode_number=episode,
        user_id=user,
        days_since_premiere=days,
        cohort_window_end_dt=PREMIERE + dt.timedelta(days - 1),
        episodes_intended_total="2",
        episodes_initial_drop="1",
        release_model="Weekly",
        episode_air_dt=PREMIERE,
        episode_watch_minutes=minutes,
    )
    return fact(**base | more)


def some_views(seed, rows=400):
    """Random views of a few seasons by few viewers, some of them unusable, some repeated."""
    rnd = random.Random(seed)
    found = []
    for _ in range(rows):
        season = rnd.choice(["RIVER", "LAKE", "HILL"])
        found.append(
            view(
                rnd.randrange(1, 9),
                rnd.choice([7, 14, 21, 28]),
                rnd.choice(["1", "2", " 2", "3", "x", None]),
                rnd.choice([0.0, 1.0, 2.0, 5.0, 30.0, 2000.0, -1.0, float("nan"), None]),
                season_display_title=rnd.choice([f"{season} S1", f"{season} S1", None]),
                platform_group=rnd.choice(["WEB_GROUP", "PRIMARY_PLATFORM_GROUP", None]),
                plan_tier=rnd.choice(["premium", "essential"]),
                genre=rnd.choice(["Drama", None]),
                release_model=rnd.choice(["Weekly", "Binge", None]) if season == "HILL" else "Weekly",
                episode_available_dt=rnd.choice([None, PREMIERE + dt.timedelta(10)]),
                episode_air_dt=rnd.choice([None, PREMIERE]),
            )
        )
    return found + rnd.sample(found, 20)


def as_dicts(rows):
    return [dict(zip(FACT_NAMES, row, strict=True)) for row in rows]


def by_season(rows):
    seasons = defaultdict(list)
    for r in as_dicts(rows):
        if r["season_display_title"] is not None:
            seasons[r["season_display_title"]].append(r)
    return seasons


def test_weekly_activity_by_hand(spark):
    rows = [view(1, 7), view(1, 14), view(1, 21, minutes=35.0)]  # away in the second window, back in the third
    rows += [view(2, 7), view(2, 14), view(2, 14, "2"), view(2, 21, "2")]  # keeps on once, then lapses
    rows += [view(3, 14, minutes=1.0), view(3, 21, minutes=1.5), view(4, 21, minutes=float("nan"))]  # never engaged
    rows += [view(5, 21, minutes=20.0), view(5, 21, minutes=20.0), view(5, 21, minutes=200.0)]  # over three full views
    got = sorted(map(tuple, activity.weekly_active_viewers(frame(spark, rows), P).collect()))
    # active, new, continuing, resumed, lapsed, minutes added
    assert [r[2:] for r in got] == [(7, 2, 2, 0, 0, 0, 60.0), (14, 1, 0, 1, 0, 1, 31.0), (21, 2, 1, 0, 1, 1, 25.5)]


@pytest.mark.parametrize("seed", [1, 2])
def test_weekly_activity_adds_up(spark, seed):
    rows = some_views(seed)
    got = activity.weekly_active_viewers(frame(spark, rows), P).collect()
    last = {}
    for r in sorted(got):
        assert r.active_viewers == r.new_viewers + r.continuing_viewers + r.resumed_viewers
        assert last.get(r.season_display_title, 0) == r.continuing_viewers + r.lapsed_viewers
        last[r.season_display_title] = r.active_viewers
    best = defaultdict(float)  # in the end, the gains of a view are its largest minutes
    for title, views in by_season(rows).items():
        for r in views:
            m = r["episode_watch_minutes"]
            if m is not None and 0 <= m <= 120:
                key = title, *(r[c] for c in ("user_id", "episode_number", "platform_group", "plan_tier"))
                best[key] = max(best[key], m)
    assert sum(r.minutes_added for r in got) == sum(best.values())


@pytest.mark.parametrize("seed", [3, 4])
def test_caught_up_is_covering_the_set(spark, seed):
    rows = some_views(seed)
    expected = {}
    for title, views in by_season(rows).items():
        for days in {r["days_since_premiere"] for r in views}:
            offered, watched = set(), defaultdict(set)
            for r in views:
                number = by_hand.integer(r["episode_number"])
                if r["days_since_premiere"] == days and number is not None:
                    since = by_hand.watchable_from(r, P)
                    if since is not None and r["cohort_window_end_dt"] >= since:
                        offered.add(number)
                    if by_hand.engaged(r, P):
                        watched[r["user_id"]].add(number)
            missing = [len(offered - seen) for seen in watched.values() if offered & seen]
            if offered:
                expected[title, days] = len(offered), len(missing), missing.count(0), missing.count(1)
    got = activity.caught_up_viewers(frame(spark, rows), P).collect()
    assert {(r[0], r[2]): tuple(r)[3:7] for r in got} == expected
    assert all(r.caught_up_rate == (r.caught_up / r.starters if r.starters else None) for r in got)


def test_completion_curve_by_hand(spark):
    # Durations: 0 and 7 finished, 7 and 14 censored.
    rows = [view(1, 7), view(1, 7, "2"), view(2, 7), view(2, 14), view(2, 14, "2"), view(3, 14), view(4, 7)]
    rows += [view(5, 21, minutes=1.0)]  # no starter, but the season's last window
    got = [tuple(r) for r in activity.completion_time_curve(frame(spark, rows), P).orderBy("duration_days").collect()]
    assert [r[:5] for r in got] == [("Weekly", 0, 4, 1, 0), ("Weekly", 7, 3, 1, 1), ("Weekly", 14, 1, 0, 1)]
    assert [r[5] for r in got] == pytest.approx([1 / 4, 1 - 3 / 4 * 2 / 3, 1 / 2])


def test_completion_curve_laws(spark):
    got = activity.completion_time_curve(frame(spark, some_views(5)), P).collect()
    for _, curve in itertools.groupby(sorted(got, key=lambda r: (r[0] or "", r[1])), key=lambda r: r[0]):
        curve = list(curve)
        for one, following in itertools.pairwise(curve):
            assert one.at_risk - one.finished - one.censored == following.at_risk
            assert one.finished_share <= following.finished_share
        assert curve[-1].at_risk == curve[-1].finished + curve[-1].censored


def test_summary_equals_sixteen_groupings(spark):
    rows = some_views(6, 700)
    starts, seen, latest = [], defaultdict(set), {}
    for title, views in by_season(rows).items():
        latest[title] = max(r["days_since_premiere"] for r in views)
        for r in filter(lambda r: by_hand.engaged(r, P), views):
            starts.append((title, r))
            if r["days_since_premiere"] == latest[title]:
                seen[title, r["user_id"]].add(by_hand.integer(r["episode_number"]))
    done = {start for start, episodes in seen.items() if len(episodes - {None}) >= 2}
    expected = {}
    for n in range(5):
        for columns in itertools.combinations(summary.SEGMENTS, n):
            groups = defaultdict(set)
            for title, r in starts:
                groups[tuple(r[c] if c in columns else None for c in summary.SEGMENTS)].add((title, r["user_id"]))
            for values, held in groups.items():
                expected[",".join(columns), *values] = len({u for _, u in held}), len(held), len(held & done)
    got = summary.executive_audience_summary(frame(spark, rows), P).collect()
    assert {tuple(r)[:5]: tuple(r)[5:8] for r in got} == expected and len(got) == len(expected)


def test_votes(spark):
    rows = [(1, "b", True), (2, "b", None), (3, "a", None), (3, "a", False), (3, "a", False), (4, None, None)]
    rows = [("x", *r) for r in rows] + [("y", 1, None, None), (None, 1, "é", None), (None, 2, "z", None)]
    table = spark.createDataFrame(rows, "k string, user_id long, name string, flag boolean")
    got = {r.k: (r.name, r.flag) for r in settled(table, ["k"], ["name", "flag"]).collect()}
    assert got == {"x": ("b", False), "y": (None, None), None: ("z", None)}


def test_catalog_does_not_depend_on_order_or_repeats(spark):
    rows = some_views(7)
    catalog = lambda rows: normalized(season_records.season_catalog(frame(spark, rows)).collect())
    once = catalog(rows)
    later = [row[:-1] + (dt.datetime(2024, 3, 1),) for row in rows[:150]]
    assert catalog(rows[::-1] + later) == once


def test_facts_carry_the_metadata_valid_when_they_landed(spark):
    day = lambda n: dt.datetime(2024, 1, n, 3)
    rows = [view(1, 7, genre="Drama", loaded_at=day(8)), view(2, 7, genre="Drama", loaded_at=day(8))]
    rows += [view(3, 7, genre="Crime", loaded_at=day(8)), view(3, 14, genre=None, loaded_at=day(15))]
    rows += [view(1, 14, genre="Crime", loaded_at=day(20)), view(1, 14, season_display_title=None, loaded_at=day(20))]
    facts = frame(spark, rows)
    by_date = season_records.metadata_by_date(facts)
    versions = season_records.metadata_history(by_date).orderBy("version").collect()
    days = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.genre, r.fact_rows) for r in versions]
    assert days == [(1, 8, 19, "Drama", 4), (2, 20, None, "Crime", 1)]
    landed = season_records.facts_as_landed(facts, by_date)
    assert landed.columns == [*facts.columns, "metadata_version"]
    found = sorted((r.loaded_at.day, r.user_id, r.genre, r.metadata_version or 0) for r in landed.collect())
    drama = [(8, 1, "Drama", 1), (8, 2, "Drama", 1), (8, 3, "Drama", 1), (15, 3, "Drama", 1)]
    assert found == [*drama, (20, 1, "Crime", 2), (20, 1, "Drama", 0)]
