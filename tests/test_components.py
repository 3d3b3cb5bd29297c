"""Components of hand-made graphs, against a direct union of the edges."""

from __future__ import annotations

import random

from marquee.operators.components import component_labels


def direct(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, v in edges:
        if u is not None and v is not None and u != v:
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def labels(spark, edges):
    return {r.node: r.component for r in component_labels(spark.createDataFrame(edges, "u long, v long")).collect()}


def test_long_chain_resolves(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    assert labels(spark, list(zip(order, order[1:]))) == {n: 0 for n in range(1, 1000)}


def test_random_graph_with_nulls_loops_and_repeats(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += edges[:20] + [(None, 4), (7, None), (9, 9)]
    assert labels(spark, edges) == direct(edges)


def test_no_edges(spark):
    assert labels(spark, []) == {}
