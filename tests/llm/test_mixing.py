import collections

import pytest
from pyspark.sql import functions as F

from seasonflow.llm.mixing import mix_sources, plan_mixture, shard_quotas


def water_filled(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by sharing the excess anew until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if per_weight * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: per_weight * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def corpus(documents, sources=7, per_source=80):
    rows = [(s * 1000 + i, "w " * (1 + (i * 37 + s) % 60), f"s{s}") for s in range(sources) for i in range(per_source * (1 + 3 * (s == 2)))]
    return documents(*rows, (-1, None, None), (-2, "three more words", None), (-3, "", "empty"))


def test_taken_words_meet_the_targets(documents):
    docs = corpus(documents)
    rows = plan_mixture(docs, block_words=500, shard_words=3000).collect()
    assert len(rows) == docs.count()
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    for s, wanted in water_filled(size).items():
        assert target[s] == pytest.approx(wanted)
        assert 0.99 * wanted - 3 <= taken[s] <= wanted + 1e-6


def test_a_long_document_leaves_no_room_open(documents):
    rows = [(s * 1000 + i, "w " * (6 if i else 400), f"s{s:02}") for s in range(12) for i in range(101)]
    plan = plan_mixture(documents(*rows), weights=(1,), share=0.5, block_words=250, shard_words=2000).collect()
    taken = collections.Counter()
    for r in plan:
        taken[r.doc_id // 1000] += r.taken
    assert all(500 - 6 < taken[s] <= 500 for s in range(12)), taken


def test_reruns_agree_and_the_mixture_holds_every_draw(documents):
    docs = corpus(documents, sources=3).withColumn("_note", F.lit("kept"))
    plan = {r.doc_id: r.shards for r in plan_mixture(docs, block_words=500, shard_words=3000).collect()}
    again = {r.doc_id: r.shards for r in plan_mixture(docs.repartition(7), block_words=500, shard_words=3000).collect()}
    assert plan == again
    mixed = mix_sources(docs, block_words=500, shard_words=3000)
    assert mixed.columns == docs.columns
    drawn = collections.Counter(r.doc_id for r in mixed.collect())
    assert drawn == collections.Counter({i: len(s) for i, s in plan.items() if s})


def test_tree_keeps_quotas_and_fills_shards_evenly(spark):
    quotas = {0: 100, 1: 1, 2: 0, 3: 59}
    leaves = shard_quotas(spark.createDataFrame(list(quotas.items()), "source_no long, quota long"), 4, seed=1).collect()
    by_source, by_shard = collections.Counter(), collections.Counter()
    for r in leaves:
        by_source[r.source_no] += r["count"]
        by_shard[r.shard] += r["count"]
    assert dict(by_source) == quotas
    assert set(by_shard.values()) == {10}
    for s in quotas:
        mine = sorted((r.shard, r["first"], r["count"]) for r in leaves if r.source_no == s)
        assert [first for _, first, _ in mine] == [sum(n for *_, n in mine[:i]) for i in range(16)]
    # Drawing without replacement leaves the halves neither equal nor separate.
    assert len({r["count"] for r in leaves if r.source_no == 0}) > 2


def test_empty_table_and_no_words(documents):
    docs = corpus(documents, sources=1)
    assert plan_mixture(docs.filter("false")).count() == 0
    assert [(r.taken, r.target) for r in plan_mixture(docs.filter("doc_id IN (-1, -3)")).collect()] == [(0, 0.0)] * 2
