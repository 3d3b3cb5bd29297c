"""Text counts against plain Python, and the promise of the calibrated cutoffs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from marquee.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python():
    rng = random.Random(9)
    parts = ["a", "bb", "é", "𝄞x", " ", " ", "\n", "\r\n", "\t", "#", "<|>", "A B C D E F G H I ", "same line\n"]
    texts = [None, "", "\n", " a"] + ["".join(rng.choices(parts, k=rng.randrange(1, 150))) for _ in range(500)]
    counts = rules.text_counts(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(counts[c][i]) for c in names) for i in range(len(texts))] == [direct(t) for t in texts]


def test_cutoffs_keep_their_promise():
    rng = np.random.default_rng(5)
    broken = 0
    for _ in range(200):
        values = np.minimum(rng.geometric(0.01, 3000), 1000)
        limit = rules.cutoffs([("s", "r", int(v), 1) for v in values], 0.05, 0.05)["s", "r"]
        broken += 0.99 ** limit > 0.05 / len(rules.RULES)
    assert broken <= 20
    assert rules.allowed_above(100, 0.01, 0.05) == -1 and rules.allowed_above(1000, 0.01, 0.05) >= 4
    assert rules.cutoffs([("s", "r", 5, 10)], 0.02, 0.05) == {}


def test_verdicts_on_odd_rows(spark, table_folder):
    # invented texts
    good = "plain words that say one thing after another and never come back to what was said before in any of them"
    rows = [(i, good + f" x{i}", "en") for i in range(3000)] + [
        (9000, good.upper(), "en"), (9001, good.upper(), None), (9002, None, "en"), (None, "a " * 9000, "fr")]
    folder = table_folder(
        documents=spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "0 as n_words"),
        labels=spark.createDataFrame([(i, 1, 0) for i in range(3000)], "doc_id long, quality int, toxic int"))
    kept = {r.doc_id: r.kept for r in rules.rule_verdicts(spark, folder).collect()}
    assert all(kept[i] for i in range(3000)) and not kept[9000] and kept[9001] and not kept[9002] and not kept[None]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert rules.apply_rules(empty, empty).count() == 0


def test_strata_with_few_ratings_get_a_cutoff(spark):
    # invented texts: 300 good ones suffice for a cutoff of their own, 100 only together with others
    good = "plain words that say one thing after another and never come back to what was said before in any of them"
    rows = [(1000 * k + i, f"{good} {'X' * (i % 7)}", lang) for k, (lang, n) in enumerate((("de", 300), ("fr", 100), ("es", 150))) for i in range(n)]
    bad = [(1000 * k + 999, good.upper(), lang) for k, lang in enumerate(("de", "fr", "es"))]
    docs = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")
    rated = spark.createDataFrame([(i,) for i, *_ in rows], "doc_id long")
    passed = {r.doc_id: r.passed for r in rules.apply_rules(docs, rated).collect()}
    assert not any(passed[i] for i, *_ in bad) and all(passed[i] for i, *_ in rows)


def test_joint_cutoffs_keep_their_promise():
    rng = np.random.default_rng(6)
    broken = 0
    for _ in range(200):
        values = rng.integers(1, 1_000_001, 400)
        least = rules.joint_cutoffs([("s", int(v), 1) for v in values], ["s"], 0.02, 0.05)["s"]
        broken += (least - 1) / 1_000_000 > 0.02
    assert broken <= 20
    assert rules.joint_cutoffs([("s", 5, 10)], ["s"], 0.02, 0.05) == {}
