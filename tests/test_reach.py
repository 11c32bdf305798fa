"""Bundles, paths and audience summaries against plain Python. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from builders import fact, frame

from seasonflow.operators import reach
from seasonflow.params import RunParams
from seasonflow.plans.seasons import audience_sketches

P = RunParams(run_date=dt.date(2024, 2, 1))
DAY = dt.date(2024, 1, 7)


def views(seed, viewers=60, titles="ABCDEFG"):
    """(user_id, title, window end, minutes), the same view in several windows and some not engaged."""
    rnd = random.Random(seed)
    found = []
    for user in range(viewers):
        for title in rnd.sample(titles, rnd.randrange(1, len(titles))):
            first = rnd.randrange(5) if rnd.random() < 0.4 else titles.index(title)
            found += [(user, title, DAY + dt.timedelta(7 * (first + n)), 30.0) for n in range(rnd.randrange(1, 3))]
    return found + [(user, "Z", DAY, rnd.choice([None, 1.0, float("nan")])) for user in range(viewers)]


def table(spark, rows):
    names = ("user_id", "season_display_title", "cohort_window_end_dt", "episode_watch_minutes")
    return frame(spark, [fact(**dict(zip(names, row, strict=True))) for row in rows + rows[:20]])


def test_bundle_equals_a_plain_greedy_run(spark):
    for seed in (1, 2):
        rows = views(seed, 40, "ABCDEFGHIJKL")
        audiences = defaultdict(set)
        for user, title, _, minutes in rows:
            if minutes == 30.0:
                audiences[title].add(user)
        everyone, reached, expected = set().union(*audiences.values()), set(), []
        while 10 * len(reached) < 9 * len(everyone):
            title = min(audiences, key=lambda t: (-len(audiences[t] - reached), t))
            fresh = len(audiences[title] - reached)
            reached |= audiences[title]
            share = len(reached) / len(everyone)
            expected.append((len(expected) + 1, title, len(audiences[title]), fresh, len(reached), share))
        got = reach.smallest_season_bundle(table(spark, rows), P)
        assert [tuple(r) for r in got.orderBy("pick").collect()] == expected and len(expected) > 1
    assert reach.smallest_season_bundle(frame(spark, []), P).count() == 0


def test_bundle_is_the_same_in_many_rounds(spark, monkeypatch):
    rows = table(spark, views(4, 60, "ABCDEFGHIJKLMNOP"))
    at_once = reach.smallest_season_bundle(rows, P, 100).orderBy("pick").collect()
    for candidates, shared in ((1, 100), (3, 100), (16, 4)):
        monkeypatch.setattr(reach, "CANDIDATES", candidates)
        monkeypatch.setattr(reach, "SHARED_SETS", shared)
        assert reach.smallest_season_bundle(rows, P, 100).orderBy("pick").collect() == at_once
    assert len(at_once) > 2


def test_bundle_takes_many_picks_in_a_round(spark):
    rows = table(spark, [(user, f"S{user % 50}", DAY, 30.0) for user in range(200)])
    spark.sparkContext.setJobGroup("bundle", "many picks")
    picks = reach.smallest_season_bundle(rows, P).count()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("bundle")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert picks == 45 and 0 < len(jobs) < 30


def test_paths_equal_listing_every_path(spark):
    rows = views(3)
    taken = defaultdict(dict)
    for user, title, day, minutes in rows:
        if minutes == 30.0:
            taken[user][title] = min(day, taken[user].get(title, day))
    counts = Counter()
    for seasons in taken.values():
        for n in range(1, len(seasons) + 1):
            for path in itertools.permutations(seasons, n):
                counts[path] += all(seasons[a] < seasons[b] for a, b in itertools.pairwise(path))
    expected = {p: (n, n / counts[p[:-1]]) for p, n in counts.items() if len(p) > 1 and n >= 5}
    got = reach.season_paths(table(spark, rows), P, least=5).collect()
    assert {tuple(r.path): (r.viewers, r.continued_share) for r in got} == expected
    assert len(got) == len(expected) and max(map(len, expected)) > 2
    assert reach.season_paths(table(spark, rows), P, least=1000).count() == 0


def test_summaries_stay_within_their_error(spark):
    # 40,000 viewers on one platform, every fourth of them on another as well, over three dates.
    viewers = spark.range(40_000).selectExpr("id AS user_id", "array('WEB', IF(id % 4 = 0, 'TV', NULL)) AS platforms")
    facts = viewers.selectExpr("*", "explode(filter(platforms, x -> x IS NOT NULL)) AS platform_group").selectExpr(
        "user_id", "platform_group", "'A' AS season_display_title", "5D AS episode_watch_minutes",
        "explode(array(0, user_id % 3)) AS day",
    )
    facts = facts.selectExpr("*", "date_add(DATE'2024-01-01', int(day)) AS loaded_at")
    got = {r.platform_group: r for r in reach.platform_reach(reach.audience_summaries(facts, P)).collect()}
    exact = {"WEB": (40_000, 40_000, 10_000, 30_000), "TV": (40_000, 10_000, 10_000, 0)}
    for platform, values in exact.items():
        assert all(abs(a - b) <= 2000 for a, b in zip(tuple(got[platform])[2:], values, strict=True))


def test_new_facts_add_summaries(spark, tmp_path):
    data, target = f"{tmp_path}/data", f"{tmp_path}/summaries"
    at = lambda n: dt.datetime(2024, 1, n, 5)
    land = lambda *rows: frame(
        spark,
        [fact(user_id=u, platform_group=g, season_display_title="A", episode_watch_minutes=9.0, loaded_at=t) for u, g, t in rows],
    ).write.mode("append").parquet(f"{data}/viewing_facts.parquet")
    counts = lambda: {r[1]: tuple(r)[2:] for r in audience_sketches(spark, data, target).collect()}
    land((1, "WEB", at(1)), (2, "WEB", at(2)), (2, None, at(2)))
    assert counts() == {"WEB": (2, 2, 1, 1), None: (2, 1, 1, 0)}
    land((3, "WEB", at(2)), (1, "TV", at(3)))
    expected = {"WEB": (3, 3, 2, 1), None: (3, 1, 1, 0), "TV": (3, 1, 1, 0)}
    assert counts() == expected
    assert counts() == expected
