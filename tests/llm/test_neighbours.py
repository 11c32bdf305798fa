import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonflow.llm.neighbours import hilbert_index, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(vectors, query, k=10):
    own = np.array(vectors[query], dtype=np.float32).astype(float)
    scores = [(float(np.sqrt(((np.array(v, np.float32).astype(float) - own) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return [(i, s) for s, i in sorted(scores)[:k]]


def found(rows):
    by_query = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(by_query[r.query_id])
    return by_query


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(hilbert_index(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(10, 32))
    vectors = {i: (centres[i % 10] + rng.normal(size=32)).tolist() for i in range(3000)}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    got = found(nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect())
    assert set(got) == set(range(0, 3000, 50))
    hits = 0
    for query, near in got.items():
        want = exact(vectors, query)
        hits += len({i for i, _ in near} & {i for i, _ in want})
        known = dict(exact(vectors, query, len(vectors)))
        assert all(score == pytest.approx(known[i], rel=1e-12) for i, score in near)
        assert len(near) == 10 and near == sorted(near, key=lambda x: (x[1], x[0]))
    assert hits >= 0.9 * 10 * len(got)


def test_odd_vectors_and_ties(spark):
    same = {i: [1.0, 2.0, 3.0] for i in range(40)}
    other = {100: [1.0, 2.0, 4.0], 101: [-1e30, 0.0, 1.0]}
    odd = [(200, None, 0), (201, [0.0, 0.0, 0.0], 0), (202, [1.0, None, 2.0], 0), (203, [float("nan"), 1.0, 1.0], 0)]
    odd += [(204, [float("inf"), 1.0, 1.0], 0), (205, [1.0], 0), (206, [], 0)]
    table = spark.createDataFrame([(i, v, 0) for i, v in (same | other).items()] + odd, SCHEMA)
    got = found(nearest_neighbours(table, F.col("vec_id").isin(0, 39, 100, 200, 201)).collect())
    assert [i for i, _ in got[0]] == list(range(1, 11))
    assert [i for i, _ in got[39]] == list(range(10))
    assert got[100] == [(i, 1.0) for i in range(10)]
    assert set(got) == {0, 39, 100}
    few = found(nearest_neighbours(table.filter("vec_id IN (0, 1, 100)"), F.col("vec_id") == 0).collect())
    assert few == {0: [(1, 0.0), (100, 1.0)]}
    assert nearest_neighbours(table.filter("vec_id >= 200 AND vec_id <> 205"), F.lit(True)).count() == 0


def test_common_vectors_do_not_hide_the_others(spark):
    vectors = {i: [1.0, 2.0, 3.0] for i in range(3000)} | {5000: [9.0, -4.0, 2.0]}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    got = found(nearest_neighbours(table, F.col("vec_id") >= 2999).collect())
    assert got == {q: exact(vectors, q) for q in (2999, 5000)}
    # A dense clump around one point fills most ranges, and few vectors lie far from it.
    rng = np.random.default_rng(9)
    vectors = {i: (1 + rng.normal(size=8) * 1e-6).tolist() for i in range(2000)}
    vectors |= {3000 + i: (rng.normal(size=8) * 50).tolist() for i in range(5)}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    got = found(nearest_neighbours(table, F.col("vec_id") >= 3000).collect())
    assert all(len(got[query]) == 10 for query in range(3000, 3005))
