"""Edge semantics of the completion rollup, each on a small hand-built table."""

import datetime as dt

from builders import fact, frame

from seasonflow.operators.catalog import canonical_episode_titles
from seasonflow.operators.engagement import flag_engaged, flag_finished
from seasonflow.params import RunParams
from seasonflow.sources.tables import ROLLUP_COUNTS

P = RunParams(run_date=dt.date(2024, 2, 1))


def counts(df, x, m):
    rows = [r for r in df.collect() if r["threshold_episode_n"] == x]
    return sum(r[ROLLUP_COUNTS[m - 1]] for r in rows)


def test_finished_without_engaged(spark):
    rows = [fact(season_display_title="T", series_display_title="T", user_id=1, episode_number="1",
                 episode_runtime_minutes=1.0, episode_watch_minutes=1.0)]
    e = flag_engaged(frame(spark, rows), P).first()["ep_threshold_met"]
    f = flag_finished(frame(spark, rows), P).first()["ep_pct_threshold_met"]
    assert (e, f) == (0, 1)


def test_nan_and_negative_minutes_never_engage(spark):
    rows = [fact(season_display_title="T", user_id=i, episode_watch_minutes=m)
            for i, m in enumerate([float("nan"), -5.0, None, 2.0])]
    got = [r["ep_threshold_met"] for r in flag_engaged(frame(spark, rows), P).orderBy("user_id").collect()]
    assert got == [0, 0, 0, 1]


def test_title_ties_go_to_smallest_title(spark):
    rows = [fact(season_display_title="T", series_display_title="T", season_number="1", episode_number="1",
                 episode_display_title=t, user_id=u) for t, u in (("b", 1), ("a", 2), (None, 3))]
    got = canonical_episode_titles(frame(spark, rows), P).first()
    assert got["episode_display_title"] == "a" and got["users_cnt"] == 1
