"""Best-fit packing: exact token ids, whole documents, and few sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import best_fit


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(7)
    parts = ["Hello", "it's", " 's", "naïve", "é", " ", "  ", "\n", "\n\n", "\t\t", "\r\n", "\xa0", "\x85", "\u3000x", " ",
             "<|endoftext|>", "<|end", "12345", "...!?", "日本語", "🙂", "\x00", "\x1c", "\x1f ", "\x0b", "don't", "\u200b"]
    texts = [None, "", " ", "\n ", "x", " x ", "word " * 5000]
    plain = [p for p in parts if not best_fit.NOT_PLAIN.search(p)]
    return texts + ["".join(rng.choices(rng.choice((parts, plain)), k=rng.randrange(1, 700))) for _ in range(200)]


def test_pieces_hold_every_token_once(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(best_fit, "BLOCK_TOKENS", 9_000)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = best_fit.fit_documents(docs.repartition(2), vocabulary, window=256, open_sequences=8).collect()
    whole = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length > 0
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        found = sorted(pieces[i])
        want = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(p[3] for p in found) == want.tobytes(), text
        assert [p[0] for p in found] == list(range(-(-len(want) // 256)))
        assert [p[1] for p in found] == np.cumsum([0] + [p[2] for p in found])[:-1].tolist()
        assert all(p[2] == 256 for p in found[1:])
    for found in sequences.values():
        found.sort()
        assert [o for o, _ in found] == np.cumsum([0] + [n for _, n in found])[:-1].tolist()
        assert sum(n for _, n in found) <= 256
    assert best_fit.fit_documents(docs.where("false"), vocabulary).count() == 0


def test_places_equal_a_plain_search():
    rng = random.Random(2)
    sequences, open_bins, next_id = best_fit.OpenSequences(100, 5), [], 0
    for _ in range(5000):
        length = rng.randrange(1, 101)
        spaces = [s for s, _ in open_bins if s >= length]
        sequence, offset = sequences.place(length)
        if spaces:
            assert offset == 100 - min(spaces)
            assert (min(spaces), sequence) in open_bins
            open_bins.remove((min(spaces), sequence))
        else:
            assert (sequence, offset) == (next_id, 0)
            next_id += 1
        left = 100 - offset - length
        if left:
            if len(open_bins) == 5:
                fullest = min(s for s, _ in open_bins)
                closed = {i for s, i in open_bins if s == fullest} - set(sequences.by_space[fullest])
                open_bins.remove((fullest, closed.pop()))
            open_bins.append((left, sequence))


def test_few_sequences():
    rng = np.random.default_rng(0)
    lengths = sorted((int(n) for n in rng.integers(1, 1025, 4000)), reverse=True)
    sequences = best_fit.OpenSequences(1024, 4096)
    for n in lengths:
        sequences.place(n)
    assert sequences.next_id <= 1.01 * sum(lengths) / 1024
