"""Packing is an exact round trip of the tokenizer's ids, without gaps or padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marquee.llm import packing


def odd_texts():
    rng = random.Random(1)
    parts = ["Hello", "it's", "naïve", "é", "́x", " ", "\n", "\t\t", " ", "\x85", "<|endoftext|>", "<|end",
             "ΟΔΟΣ", "ǅ", "12345", "...!?", "日本語", "🙂", "\x00", "\x1f", "İ", "a‍b", "Word,", "WORD!!", "élan.", "É;", "×.", "'s.", "x—.", "a_b", "<|EndOfText|>", "rock'n'roll", "don'T!"]
    texts = [None, "", " ", "x", "word " * 9000]
    return texts + ["".join(rng.choices(parts, k=rng.randrange(1, 900))) for _ in range(120)]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 20_000)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = packing.pack_documents(docs.repartition(2), packing.default_tokenizer(), window=512).collect()
    whole = Tokenizer.from_file(packing.default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, r.tokens, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        found = sorted(pieces[i])
        want = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(p[1] for p in found) == want.tobytes()
        assert [p[0] for p in found] == np.cumsum([0] + [len(p[1]) // 4 for p in found])[:-1].tolist()
        assert {p[2] for p in found} == {len(want)}
    for found in sequences.values():
        found.sort()
        total = sum(n for _, n in found)
        assert [o for o, _ in found] == np.cumsum([0] + [n for _, n in found])[:-1].tolist()
        assert total == 512 or (total < 512 and total & (total - 1) == 0)
    assert packing.pack_documents(docs.where("false"), packing.default_tokenizer()).count() == 0


def test_most_documents_stay_whole():
    rng = np.random.default_rng(0)
    lengths = rng.lognormal(6, 1, 4000).astype(int) % 4000 + 1
    full, left = packing.pack([(k, 0, int(n)) for k, n in enumerate(lengths)], 4096)
    assert all(sum(n for *_, n in s) == 4096 for s in full)
    assert sum(n for s in [*full, left] for *_, n in s) == lengths.sum()
    assert sum(len(s) for s in [*full, left]) < 1.4 * len(lengths)


def test_least_squares_against_a_known_solution():
    rng = np.random.default_rng(3)
    a = rng.random((12, 6))
    want = np.array([2.0, 0, 1.5, 0, 0, 4])
    np.testing.assert_allclose(packing.non_negative_least_squares(a, a @ want), want, atol=1e-6)
