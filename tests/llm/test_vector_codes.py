import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from seasonflow.llm.vector_codes import compress, reassigned, squared_distances


def by_hand(rows, parts, entries, rounds):
    """(vec_id, code, error, label_error) of (vec_id, vector, label) rows, and the codebooks' name, by plain k-means."""
    rows = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in sorted(rows, key=lambda r: r[0])]
    width = len(rows[0][1]) // parts
    codes, errors, books = defaultdict(str), defaultdict(int), []
    for p in range(parts):
        cut = [v[p * width : (p + 1) * width] for _, v, _ in rows]
        book = cut[:entries]
        far = lambda x, entry: sum((a - b) ** 2 for a, b in zip(x, entry, strict=True))
        nearest = lambda x, book=book: min(range(len(book)), key=lambda j: (far(x, book[j]), j))
        for _ in range(rounds):
            chosen = [nearest(x, book) for x in cut]
            members = [[x for x, c in zip(cut, chosen, strict=True) if c == j] for j in range(len(book))]
            book = [
                [sum(xs) // len(xs) for xs in zip(*own, strict=True)] if own else old
                for own, old in zip(members, book, strict=True)
            ]
        for (i, _, _), x in zip(rows, cut, strict=True):
            best = nearest(x, book)
            codes[i] += f"{best:02x}"
            errors[i] += far(x, book[best])
        books += [str(x) for entry in book for x in entry]
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += errors[i]
    found = {(i, codes[i], errors[i], by_label[label]) for i, _, label in rows}
    return found, hashlib.sha256(",".join(books).encode()).hexdigest()


def made(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_codes_match_plain_k_means(spark):
    rnd = random.Random(4)
    centres = [[rnd.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    rows = [
        (i, [float(np.float32(x + rnd.gauss(0, 0.3))) for x in centres[i % 5]], rnd.choice([1, 2, None])) for i in range(400)
    ]
    rows += [(1000 + i, rows[0][1], 1) for i in range(30)] + [(2000, [0.0] * 12, None)]
    odd = [(-5, None, 1), (-4, [float("nan")] * 12, 1), (-3, [None] + [0.1] * 11, 1), (-2, [float("inf")] * 12, 1), (-1, [], 1)]
    for entries, rounds in ((6, 6), (16, 2)):
        expected, name = by_hand(rows, 4, entries, rounds)
        got = compress(made(spark, rows + odd), parts=4, entries=entries, rounds=rounds).collect()
        assert {(r.vec_id, r.code, r.error, r.label_error) for r in got} == expected
        assert {r.codebooks_sha256 for r in got} == {name}


def test_bounds_spare_most_comparisons_and_change_nothing():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (8, 6))
    part = centres[rng.integers(0, 8, 5000)] + rng.integers(-300, 300, (5000, 6))
    history = (centres + rng.integers(-500, 500, (8, 6)))[None]
    code, compared = np.zeros(5000, np.int64), np.zeros(5000, np.int64)
    own, second = np.full(5000, np.inf), np.full(5000, -np.inf)
    compares = []
    for _ in range(6):
        compares.append(reassigned(part, history, code, compared, own, second))
        assert (code == squared_distances(part, history[-1]).argmin(axis=1)).all()
        moved = np.array([part[code == j].sum(axis=0) // max(1, (code == j).sum()) for j in range(8)])
        history = np.concatenate([history, moved[None]])
    assert compares[0] == 5000 and sum(compares[1:]) < 2500


def test_few_repeated_and_missing_rows(spark):
    rows = [(1, [0.5, 0.5, 1.0], None), (1, [0.5, 0.5, 1.0], None), (None, [0.25, 0.0, 1.0], 3)]
    table = made(spark, rows).withColumnRenamed("vec_id", "code").withColumnRenamed("code", "vec_id").selectExpr("*", "1 AS error")
    got = compress(table, parts=2).collect()
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert compress(table.filter("false")).count() == 0
