"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from marquee.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def random_words(rng, size, letters="abé", longest=9):
    return {"".join(rng.choices(letters, k=rng.randrange(5, longest + 1))) for _ in range(size)}


def test_sorted_scan_equals_all_pairs():
    rng = random.Random(3)
    for _ in range(60):
        start = rng.choice(("", "ab", "abba"))
        words = sorted({start + word for word in random_words(rng, 40)})
        found = sorted(spelling.near_pairs(words, len(start)))
        assert found == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


def direct(counts):
    words = {word: n for word, n in counts.items() if word is not None and len(word) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best is not None and words[best] >= 2 * words[word] else None
    def root(word):
        return word if form[word] is None else root(form[word])
    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_variants_equal_direct_search(spark):
    rng = random.Random(5)
    words = [*random_words(rng, 300), "a" * 400, "a" * 401, "a" * 399 + "b", "tiny"]
    counts = Counter({word: rng.choice((1, 2, 3, 4, 7, 8, 16, 17, 40)) for word in words})
    spoken = list(counts.elements())
    rng.shuffle(spoken)
    texts = [" ".join(spoken[k::50]).replace("a", "A") for k in range(50)] + [None, "", "12 3"]
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, form string")
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = direct(counts)
    assert {tuple(r) for r in got.collect()} == want
    assert any(form != root for _, form, root, *_ in want if form)
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 2)
    docs = spark.createDataFrame([("Ärger über ÀB-ab x1y ab",), (None,), ("",), ("AB",)], "text string")
    got = {tuple(r) for r in spelling.word_counts(docs).collect()}
    assert got == {("Ärger", 1), ("über", 1), ("Àb", 1), ("ab", 3), ("x", 1), ("y", 1)}
