"""Near-duplicate groups against a direct comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import jaccard_join


def direct(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label, links = {k: k for k in sets}, dict.fromkeys(sets, 0)
    keys = sorted(sets)
    pairs = [(a, b) for i, a in enumerate(keys) for b in keys[:i] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
        low, high = sorted((label[a], label[b]))
        label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k], links[k]) for k in sets}


def made_up_rows():
    """Invented texts: chains of edited copies, exact copies, and a passage that many share."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n\t ", "one", "One", "two words", "a b c", "é ü\x85x", "x " * 5000]
    for n in (4, 9, 12, 25, 60, 150, 400):
        for _ in range(3):
            words = rng.choices(vocabulary, k=n)
            for _ in range(12):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(rng.randrange(1 + n // 40 + 1)):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
                if rng.random() < 0.3:
                    words += rng.choices(vocabulary, k=1 + n // 30)
    texts += [" ".join(rng.choices(vocabulary, k=40) + passage + rng.choices(vocabulary, k=40)) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 60)])
def test_equals_direct_comparison(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_SLICE", 3000)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as id", "1 as block")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in jaccard_join.near_duplicates(docs, shingle_words=size, percent=percent).collect()}
    assert got == direct(rows, size, percent)


def test_only_texts_with_shared_shingles_are_compared(spark):
    """Invented texts that share a passage; only the edited copies can be linked, and only they are cut and compared."""
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{passage} " + " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(200)) for _ in range(300)]
    rows = list(enumerate(texts + [texts[7] + " more", texts[7], texts[8]]))
    source = spark.createDataFrame(rows, "id long, text string").repartition(5)
    classes = spark.createDataFrame(
        [(i, int(s.sum(dtype=np.uint64).view(np.int64)), len(s)) for i, s in enumerate(
            jaccard_join.shingle_sets(jaccard_join.Words(pa.array([t for _, t in rows[:301]]), lower=True), 3))],
        "id long, d1 long, n_shingles long")
    assert sorted(r.id for r in jaccard_join.linkable_sets(source, classes, 3, 90).collect()) == [7, 300]


def test_tree_join_of_two_sides():
    rng = np.random.default_rng(4)
    base = np.arange(300, dtype=np.uint64)
    sets = [np.sort(rng.choice(base, 280, replace=False)) for _ in range(60)]
    side = np.arange(60) % 2
    x, y = jaccard_join.tree_join(sets, side, 88)
    want = {(i, j) for i in range(60) for j in range(i) if side[i] != side[j]
            and 100 * len(np.intersect1d(sets[i], sets[j])) >= 88 * len(np.union1d(sets[i], sets[j]))}
    assert {(max(p), min(p)) for p in zip(x.tolist(), y.tolist())} == want and want


def test_empty_table_missing_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (3, "A b c"), (4, None)]
    got = sorted(map(tuple, jaccard_join.near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(3, 1, 3, 2), (4, 0, 4, 0), (5, 1, 3, 2), (5, 1, 3, 2), (None, 1, None, 0)]
    docs = spark.createDataFrame(rows + [(6, "d e f"), (None, None)], schema).selectExpr("*", "1 as component_id")
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 6, None, None]


def test_large_group_is_compared_in_pieces(monkeypatch):
    """1500 sets that differ in one element each make a million pairs, never held at once."""
    monkeypatch.setattr(jaccard_join, "PAIRS_AT_ONCE", 10_000)
    base = np.arange(40, dtype=np.uint64)
    sets = [np.append(base, np.uint64(100 + i // 2)) for i in range(1500)]
    pieces = [len(x) for x, _ in jaccard_join.linked_pairs(sets, np.zeros(1500, int), 90)]
    assert sum(pieces) == 1500 * 1499 // 2 and max(pieces) <= 20_000


def test_links_with_more_slices_than_sets(spark, monkeypatch):
    """Some slices of a small group are empty; each link still counts once."""
    monkeypatch.setattr(jaccard_join, "SETS_PER_SLICE", 1)
    words = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join(words[:100 + i] + [f"x{i}"] + words[101 + i:])) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == direct(rows, 5, 80) and {links for *_, links in got.values()} == {5}
