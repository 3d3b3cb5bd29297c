"""Frequency scores against plain Python, and the mixed model on texts it has not learned from."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import context_mixing as model

SCHEMA = "doc_id long, text string, score int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def direct(rows):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) + [None] for _, t, *_ in rows]
    held = [zlib.crc32(str("" if i is None else i).encode()) % 5 == 1 for i, *_ in rows]
    counts = Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
    n = sum(counts.values())
    scale = n + 0.5 * (len(counts) + 1)
    return sorted((repr(i), h, len(ws), sum(w in counts for w in ws), n,
                   round(sum(math.log10((counts[w] + 0.5) / scale) for w in ws), 6))
                  for (i, *_), ws, h in zip(rows, tokens, held))


@pytest.mark.parametrize("shard_bytes", [1, 8 << 20])
def test_frequency_scores(spark, shard_bytes, monkeypatch):
    monkeypatch.setattr(model, "SHARD_BYTES", shard_bytes)
    rows = [(i, " ".join(f"W{(i * k) % 37}" for k in range(i % 50)) + "\né\x0bÉ", 0) for i in range(300)]
    rows += [(400, None, 0), (401, "", 0), (None, "w1 w2", 0), (7, rows[7][1], 0), (402, "w1 " * 50000, 0), (406, " \n", 0)]
    found = model.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((repr(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in found) == direct(rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_no_rows(spark):
    assert model.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_beats_frequency_on_held_out_texts(spark, mid_dir):
    held = model.text_scores(spark, mid_dir).where("held_out").collect()
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_probabilities_of_all_next_words_sum_to_one_at_most():
    def score(*words):
        tokens = model.Tokens(np.array([len(words)]), np.array(words), 6)
        known = {"count": np.array([1, 1, 1, 1, 1, 0]), "successor": np.array([1, 3, 6, 0, 0, -1]),
                 "hits": np.array([5, 1, 1, 1, 0, 0]), "seen": np.array([6, 4, 1, 1, 0, 0])}
        found = model.log_scores(tokens, np.zeros(1, np.int64), known)
        return found["logs"][0] - found["n_left"][0] * math.log10(5 + 0.5 * 6)

    rng = np.random.default_rng(3)
    for length in range(1, 30):
        past = rng.choice(6, length, p=[0.3, 0.3, 0.2, 0.1, 0.05, 0.05])
        total = sum(10 ** (score(*past, word) - score(*past)) for word in range(6))
        assert 0.3 < total <= 1 + 1e-9


def test_followers_are_summed_over_all_shards(spark):
    """Every shard's own favourite after "a b" is another word than the corpus's."""
    vocabulary = lambda i: [word << 40 for word in (101, 102, 103, 200 + i)]
    text = [0, 1, 3, 0, 1, 3, 0, 1, 3, 0, 1, 2, 0, 1, 2]
    shards = spark.createDataFrame([(i, [0], [len(text)], text, vocabulary(i)) for i in range(6)],
                                   "shard long, fold array<int>, n_tokens array<long>, token array<int>, word array<long>")
    found = [(r.hits, r.seen) for r in model.corpus_followers(shards).collect()]
    assert found.count((12, 30)) == 2


def test_few_bytes_are_moved_per_word(spark):
    """Made-up texts of random words, so that nearly every pair of words is new."""
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.zipf(1.3, 20000) % 50000)) for _ in range(4)]
    shards = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, fold int").coalesce(1).mapInArrow(
        model._shards, "shard long, size long, id array<long>, fold array<int>, n_bytes array<long>, n_tokens array<long>, "
                       "frequent array<long>, times array<long>, token binary, word binary")
    dealt = shards.mapInArrow(model._dealt(1, model.Parts([], [])), "shard long, bucket long, word binary, count binary, "
                              "context binary, follow binary, successor binary, hits binary").drop("shard", "bucket").first()
    assert sum(map(len, dealt)) < 12 * 80004


def test_scores_do_not_depend_on_buckets_or_parts(spark, monkeypatch):
    words = ["the", "of", *(f"w{i}" for i in range(40))]
    rng = np.random.default_rng(7)
    docs = spark.createDataFrame([(i, " ".join(words[k % 42] for k in rng.zipf(1.4, 80)), 0) for i in range(200)], SCHEMA)
    monkeypatch.setattr(model, "SHARD_BYTES", 4000)
    scores = lambda: [(r.doc_id, r.n_known, round(r.base_score, 6), round(r.score, 6))
                      for r in model.score_texts(docs).orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr(model, "BUCKET_SIZE", 5000)
    monkeypatch.setattr(model, "PART_SIZE", 300)
    assert scores() == whole
