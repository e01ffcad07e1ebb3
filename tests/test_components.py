"""Connected components settle quickly on long chains and agree with a plain union-find."""

from __future__ import annotations

import random

from tiffin.operators import components


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    small_star = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda e: rounds.append(1) or small_star(e))
    order = list(range(1000))
    random.Random(7).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = components.connected_components(edges).collect()
    assert len(labels) == 1000
    assert {r.label for r in labels} == {0}
    assert len(rounds) < 20


def test_random_graph_with_loops_nulls_and_repeats(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    edges += edges[:20] + [(400, 400), (5, 5), (None, 3), (7, None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    got = components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted((r.node, r.label) for r in got) == sorted((x, find(x)) for x in parent)


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
