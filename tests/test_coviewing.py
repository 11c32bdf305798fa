"""Shared viewers equal a brute-force pair count."""

import itertools
import random
from collections import Counter

from seasonflow.operators.coviewing import shared_viewer_counts


def test_counts_match_pairs(spark):
    rng = random.Random(5)
    titles = [f"T{i}" for i in range(12)] + ["é S1", "a "]
    seen = {user: rng.sample(titles, rng.randint(0, 6)) for user in range(60)} | {99: titles}
    expected = Counter(pair for watched in seen.values() for pair in itertools.combinations(sorted(watched), 2))
    rows = [(title, user) for user, watched in seen.items() for title in watched]
    got = shared_viewer_counts(spark.createDataFrame(rows, "season_display_title string, user_id long"))
    assert {(r.season_a, r.season_b): r.shared_users for r in got.collect()} == expected
