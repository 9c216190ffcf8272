"""Connected components: right labels, in few rounds, on chains and stars."""

from __future__ import annotations

import random

from wxarchive.operators import components


def _labels(spark, edges):
    return {r.id: r.label for r in components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}


def test_long_chain_in_few_rounds(spark, monkeypatch):
    order = list(range(1000))
    random.Random(4).shuffle(order)
    written, save = [], components.saved
    monkeypatch.setattr(components, "saved", lambda df, name: written.append(name) or save(df, name))
    assert set(_labels(spark, list(zip(order, order[1:]))).values()) == {0}
    assert written.count("component-parents") <= 20


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(400, i) for i in range(401, 440)]
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        root[max(find(a), find(b))] = min(find(a), find(b))
    linked = {v for a, b in edges if a != b for v in (a, b)}
    assert _labels(spark, edges + [(None, 1)]) == {v: find(v) for v in linked}


def test_no_edges(spark):
    assert _labels(spark, []) == {}
