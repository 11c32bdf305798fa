"""Each step of the rollup on its own, with rows worked out by hand for the three small seasons in ``builders``."""

import datetime as dt

import pytest
from builders import binge_g3, fact, frame, movie_g2, weekly_g1

from seasonflow.operators import catalog, engagement, quality
from seasonflow.operators.audience import survivorship_counts
from seasonflow.params import RunParams

P = RunParams(run_date=dt.date(2024, 2, 1))


@pytest.fixture(scope="module")
def facts(spark):
    return frame(spark, weekly_g1() + movie_g2() + binge_g3()).cache()


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_episode_sequence(facts):
    got = rows(catalog.episode_sequence(facts, P), "season_display_title", "episode_number", "episode_seq")
    assert got == [("G1 S1", str(n), n) for n in (1, 2, 3, 4)] + [("G2", "1", 1)] + [("G3 S1", str(n), n) for n in (1, 2, 3)]


def test_viewer_histories(facts):
    got = engagement.viewer_histories(facts.filter("season_display_title = 'G1 S1'"), P).collect()
    histories = {r.user_id: [tuple(h) for h in r.history] for r in got}
    assert histories == {
        1: [("1", 1, 1), ("2", 1, 1), ("3", 1, 1)],
        2: [("1", 1, 1), ("2", 1, 0)],
        3: [("2", 1, 0), ("3", 1, 1)],
        4: [("1", 0, 0)],
        5: [("1", 1, 1), ("2", 1, 1), ("3", 1, 1), ("4", 1, 1)],
    }


def test_adjusted_season_length(facts):
    columns = ("season_display_title", "intended_n", "drop_n", "episodes_total_adjusted")
    assert rows(catalog.adjusted_season_length(facts, P), *columns) == [("G1 S1", 4, 1, 4), ("G2", 0, 0, 0), ("G3 S1", 6, 2, 2)]
    exempt = P.replace(binge_cap_exempt_titles=("G3 S1",))
    assert rows(catalog.adjusted_season_length(facts, exempt), *columns)[2] == ("G3 S1", 6, 2, 6)


def test_availability_and_bounds(facts):
    # The fourth weekly episode airs a day after the window's end.
    counts = ("season_display_title", "episodes_available_raw", "episodes_total_adjusted", "episodes_total_available")
    assert rows(catalog.episode_availability(facts, P), *counts) == [("G1 S1", 3, 4, 3), ("G2", 1, 0, 0), ("G3 S1", 3, 2, 2)]
    bounds = [f"batch_{which}_episode_number" for which in ("first", "final", "penultimate")]
    got = rows(catalog.episode_bounds(facts, P), "season_display_title", *bounds)
    assert got == [("G1 S1", 1, 4, 2), ("G2", 1, 1, None), ("G3 S1", 1, 3, 2)]


def test_thresholds_and_their_labels(facts):
    columns = catalog.THRESHOLD_COLUMNS[-7:]
    title = "season_display_title"
    series = [("G1 S1", 3, 3, 4, 1, 4, 2, x) for x in (1, 2, 3, 4)] + [("G3 S1", 2, 3, 2, 1, 3, 2, x) for x in (1, 2)]
    movie = ("G2", 0, 0, 0, 1, 0, 0, 1)
    assert rows(catalog.series_thresholds(facts, P), title, *columns) == series
    assert rows(catalog.movie_thresholds(facts, P), title, *columns) == [movie]
    labels = [(*row, str(row[-1]), "G2" if row[0] == "G2" else f"Episode {row[-1]}") for row in [*series, movie]]
    assert rows(catalog.threshold_spine(facts, P), title, *columns, "episode_number", "episode_title") == sorted(labels, key=str)


def test_one_mistyped_total_changes_no_other_row(spark):
    mistyped = weekly_g1(episodes_intended_total="99999999999", user_id=77)[:1]
    facts = frame(spark, weekly_g1() + mistyped)
    survivors = survivorship_counts(facts, P).orderBy("threshold_x").collect()
    assert [(r.threshold_x, r.starters, r.reached_x) for r in survivors] == [(1, 5, 5), (2, 5, 4), (3, 5, 2), (4, 5, 1)]
    assert catalog.series_thresholds(facts, P).count() > 0
    listed = quality.implausible_season_totals(facts).collect()
    assert [tuple(r) for r in listed] == [("G1 S1", "99999999999", "1", 1)]


def test_far_dates_are_kept_while_they_exist(spark):
    views = [
        fact(season_display_title="A", release_model="Weekly", episode_number=n, episodes_initial_drop="0")
        for n in ("400000", "-90000", "500000", "9223372036854775807")
    ]
    got = engagement.normalize_episode_dates(frame(spark, views), P).collect()
    premiere = dt.date(2024, 1, 1)
    far = [premiere + dt.timedelta(weeks=weeks) for weeks in (400000, -90000)]
    assert [r.normalized_episode_dt for r in got] == [*far, None, None]
