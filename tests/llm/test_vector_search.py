"""Nearest vectors against a search through all pairs."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from marquee.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score int"


def direct(rows, queries, k):
    usable = lambda r: r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    whole = lambda v: [math.floor(1024 * Fraction(x)) for x in v]
    found = set()
    for q, v, _ in filter(usable, queries):
        scores = sorted((-sum(a * b for a, b in zip(whole(v), whole(w))), i) for i, w, _ in filter(usable, rows) if i != q)
        scores = [(s, i) for s, i in scores if abs(s) < 2 ** 63]
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("size,scale", [(40, 1.0), (3, 1.0), (20, 3e5)])
def test_equals_search_through_all_pairs(spark, size, scale, monkeypatch):
    monkeypatch.setattr(vector_search, "VALUES_PER_CELL", 4000)
    rng = random.Random(size)
    rows = [(i, [scale * rng.choice([-1, -0.5, 0, 0.3, 0.7]) * rng.random() ** 3 for _ in range(size)], 0) for i in range(700)]
    rows += [(1000 + i, rows[5][1], 0) for i in range(30)]
    odd = [(None, rows[1][1], 0), (2000, None, 0), (2100, [None] * size, 0), (2200, [math.nan] * size, 0),
           (2300, [math.inf] * size, 0), (2400, [], 0), (2500, rows[2][1][:2], 0),
           (2601, [3e9] + [0.0] * (size - 1), 0), (2700, [0.0, 4e9], 0), (2801, [1e200, 1e-9], 0), (2900, [7e300], 0)]
    rows += odd + [rows[7]]
    queries = [r for r in rows if r[0] is not None and r[0] % 100 == 0]
    df = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest(df, df.where("vec_id % 100 = 0"), 10).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == direct(rows, queries, 10)


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(100, [1.0], 0), (1, [0.5], 0)], SCHEMA)
    assert [tuple(r) for r in vector_search.nearest(df, df.where("vec_id = 100")).collect()] == [(100, 1, 1, 1024 * 512)]
    assert vector_search.nearest(df.limit(0), df).count() == 0
    assert vector_search.nearest(df, df.limit(0)).count() == 0
