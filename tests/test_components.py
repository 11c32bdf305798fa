"""Components equal a brute-force union-find on small made-up graphs."""

import random

from seasonflow.operators import components
from seasonflow.operators.components import connected_components


def _union_find(edges):
    parent = {n: n for e in edges for n in e}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in parent}


def _found(spark, edges):
    return {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"S{i:02d}" for i in range(30)]
    edges = [tuple(rng.sample(nodes[10:], 2)) for _ in range(14)] + [(nodes[0], nodes[0]), (nodes[12], nodes[12])]
    assert _found(spark, edges) == _union_find(edges)


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    nodes = [f"{i:03d}" for i in range(200)]
    random.Random(2).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    rounds, keep = [], components.materialise
    monkeypatch.setattr(components, "materialise", lambda df, purpose: rounds.append(purpose) or keep(df, purpose))
    assert set(_found(spark, edges).values()) == {"000"}
    assert len(rounds) <= 12
