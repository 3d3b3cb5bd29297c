"""Mixing reaches its quotas, by hand-made and by random tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing


def test_capped_shares():
    assert mixing.capped_shares({"a": 10, "b": 100, "c": 10}, {"a": 1, "b": 1, "c": 4}, 3) == {"a": 30, "b": 60, "c": 30}
    assert mixing.capped_shares({"a": 0}, {"a": 1}, 3) == {"a": 0}
    assert mixing.capped_shares({}, {}, 3) == {}


def test_each_source_near_its_target(spark, table_folder):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 90)), rng.choice(["b", "b", "b", "b", "é", "Z", None, "a", "c"]))
            for i in range(3000)]
    rows += [(9001, None, "a"), (9002, None, "empty"), (None, "w w", "c")]
    folder = table_folder(documents=spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mixing.mixed_sources(spark, folder).collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(mixing.mixed_sources(spark, folder).collect(), key=str)
    words, taken = Counter(), Counter()
    source = {i: s for i, _, s in rows}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        words[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    order = sorted([s for s in words if s is not None]) + [None]
    want = mixing.capped_shares(dict(words), {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)}, 3)
    for r in got:
        assert r.source_size == words[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 2 for s in words)


def test_one_very_large_document(spark, table_folder):
    """Where the cut meets a document larger than the quota, smaller ones fill the quota."""
    rows = [(i, "w " * (i % 40 + 1), "ab"[i % 2]) for i in range(400)] + [(1000, "w " * 9_000, "a"), (1001, "w " * 9, "c")]
    folder = table_folder(documents=spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken, target, once = Counter(), {}, {}
    for r in mixing.mixed_sources(spark, folder).collect():
        s = "abc"[0 if r.doc_id == 1000 else 2 if r.doc_id == 1001 else r.doc_id % 2]
        taken[s], target[s] = taken[s] + r.taken, r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target), (taken, target)


def test_nearest_sum():
    rng = random.Random(0)
    for _ in range(300):
        sizes, goal = [rng.randrange(1, 40) for _ in range(rng.randrange(9))], rng.randrange(90)
        best = min(abs(goal - sum(some)) for n in range(len(sizes) + 1) for some in combinations(sizes, n))
        chosen = mixing.nearest_sum(sizes, goal)
        assert len(set(chosen)) == len(chosen) and abs(goal - sum(sizes[k] for k in chosen)) == best


def test_small_tables_reach_their_targets(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
        sums = (mixing.mixed_sources(spark, folder).join(docs, "doc_id").groupBy("source")
                .agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.min(
                    F.when(F.col("size") > 0, F.col("size"))).alias("smallest")).collect())
        for r in sums:
            assert abs(r.taken - r.target) <= max(0.02 * r.target, r.smallest / 2) + 1, r


def test_overlapping_sources_fill_all_quotas(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a"] if i % 3 else ["a", "b"]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held array<string>").withColumn("size", F.lit("x"))
    sizes = mixing.measured(docs, F.col("held"))
    plan = mixing.plan_mix(sizes, {"sa": 2000, "sb": 1500})
    got = Counter()
    for r in mixing.takes(sizes, plan).collect():
        assert all(t[1:] in r.doc.held for t in r.takes)
        for t in r.takes:
            got[t] += len(r.doc.text.split())
    assert abs(got["sa"] - 2000) <= 14 and abs(got["sb"] - 1500) <= 14


def test_mixed_corpus_keeps_columns(spark):
    docs = spark.createDataFrame([(i, "w w", "ab"[i % 5 == 0], i, "p") for i in range(100)],
                                 "doc_id long, text string, source string, size int, place string")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and 85 <= mixed.count() <= 115
    assert mixing.mix_documents(docs.where("false")).count() == 0
