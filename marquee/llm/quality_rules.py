"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule measures something that grows as a text gets worse.  Per stratum
(language), rated good documents set the cutoff: the strictest one for which an
exact binomial bound still promises that at most a small share of all good
documents lies above it.  The promise holds for all rules and strata at once
(Bonferroni).

A stratum with too few ratings for a cutoff per rule gets one for all rules
together: how common a document's most unusual value must be among the
stratum's documents.  That takes a fifth of the ratings.  Strata with still
fewer are calibrated together, and the promise is then about their good
documents as a whole, or about those of all strata if even they have too few.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import Words, chunks, mix, window_hashes
from marquee.session import ship_package
from marquee.sources.scratch import StagedTables
from marquee.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: Whole numbers from 0 to 1000, so that a histogram of each is small whatever the corpus.
RULES = {
    "repeated_words": "1000 * n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "1000 * n_dup_lines / greatest(n_lines, 1)",
    "symbols": "1000 * n_symbols / greatest(n_words + n_symbols, 1)",
    "capitals": "1000 * n_capitals / greatest(word_chars, 1)",
    "word_length": "least(10 * word_chars / greatest(n_words, 1), 1000)",
}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    words, n = Words(texts), len(texts)
    data, row = words.data, words.row
    total = lambda flags: np.concatenate(([0], np.cumsum(flags)))
    within = lambda flags: np.diff(total(flags)[words.bounds])
    starts = total((data & 0xC0) != 0x80)
    counts = {"n_words": words.count, "n_symbols": within(SYMBOLS[data]),
              "word_chars": np.bincount(row, starts[words.end] - starts[words.start], minlength=n),
              "n_capitals": within((data >= ord("A")) & (data <= ord("Z")))}

    breaks = np.flatnonzero(data == 0x0A)
    first = np.sort(np.concatenate((words.bounds[:-1], breaks + 1)))
    last = np.sort(np.concatenate((words.bounds[1:], breaks)))
    full = np.searchsorted(words.start, last) > np.searchsorted(words.start, first)
    first, last = first[full], last[full]
    owner = np.searchsorted(words.bounds, first, "right") - 1
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    _, once = np.unique(mix(words.span_hashes(first, last) ^ salt[owner]), return_index=True)
    counts["n_lines"] = np.bincount(owner, minlength=n)
    counts["n_dup_lines"] = counts["n_lines"] - np.bincount(owner[once], minlength=n)

    windows = window_hashes(words.hashes(), WINDOW)
    whole = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:][:len(windows)])
    _, place, seen = np.unique(windows[whole] ^ salt[row[whole]], return_inverse=True, return_counts=True)
    repeated = whole[seen[place] > 1]
    covered = np.cumsum(np.bincount(repeated, minlength=len(row) + 1)[:len(row)]
                        - np.bincount(repeated + WINDOW, minlength=len(row) + 1)[:len(row)]) > 0
    counts["n_repeat_words"] = np.bincount(row[covered], minlength=n)
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        counts = text_counts(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("stratum"), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS]],
            names=["id", "stratum", *COUNTS])


def allowed_above(n: int, share: float, doubt: float) -> int:
    """How many of ``n`` good documents may exceed a cutoff: the largest k for which seeing
    k or fewer has a probability of at most ``doubt`` if the true share is ``share``; -1 if none."""
    chance, k = 0.0, -1
    while k < n:
        k += 1
        chance += math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                           + k * math.log(share) + (n - k) * math.log1p(-share))
        if chance > doubt:
            return k - 1
    return n


def cutoffs(histogram: list[tuple], share: float, doubt: float) -> dict[tuple, int]:
    """The strictest safe cutoff by (stratum, rule), from rows (stratum, rule, value, good documents)."""
    groups = defaultdict(list)
    for stratum, rule, value, count in histogram:
        groups[stratum, rule].append((value, count))
    found = {}
    for key, values in groups.items():
        room = allowed_above(sum(c for _, c in values), share / len(RULES), doubt / len(groups))
        for value, count in sorted(values, reverse=True):
            if room < 0:
                break
            found[key] = value
            room -= count
            if room < 0:
                break
    return found


def commonness(histogram: list[tuple]) -> dict[str | None, dict[str, list[int]]]:
    """By stratum and rule, for each value: millionths of the documents that have it or a greater one.

    From rows (stratum, rule, value, documents).
    """
    counts = defaultdict(lambda: {r: np.zeros(1001, np.int64) for r in RULES})
    for stratum, rule, value, count in histogram:
        counts[stratum][rule][value] = count
    return {stratum: {r: (-(-1_000_000 * np.cumsum(c[::-1])[::-1] // c.sum())).tolist() for r, c in by_rule.items()}
            for stratum, by_rule in counts.items()}


def joint_cutoffs(histogram: list[tuple], strata: list, share: float, doubt: float) -> dict[str | None, int]:
    """How common a document of each of ``strata`` must be, from rows (stratum, commonness, good documents) of all strata."""
    rated = defaultdict(Counter)
    for stratum, common, count in histogram:
        rated[stratum][common] += count

    def least(group) -> int | None:
        values = sum((rated[s] for s in group), Counter())
        room = allowed_above(values.total(), share, doubt)
        if room >= 0:
            for common, count in sorted(values.items()):
                room -= count
                if room < 0:
                    return common
        return None

    found = {s: least([s]) for s in strata}
    few = [s for s in strata if found[s] is None]
    pooled = least(few)
    if pooled is None:
        pooled = least(list(rated))
    return {s: c for s, c in (found | dict.fromkeys(few, pooled)).items() if c is not None}


def apply_rules(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                stratum_col: str = "lang", share: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Counts of every document and whether the rules pass it.

    ``good`` holds the ids of documents rated good.  With a probability of
    ``1 - doubt``, the rules reject at most ``share`` of the good documents of
    every stratum, or of several strata as a whole where each has too few
    ratings.  One row per input row: ``id_col``, COUNTS and ``passed``.
    Null texts count as empty; null strata form a stratum of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
                         F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    counted = StagedTables(spark, "quality-rules").write(source.mapInArrow(
        _count, f"id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)), "counts")
    values = counted.select("*", *[F.expr(f"cast({e} as int)").alias(r) for r, e in RULES.items()])
    rated = values.join(good.select(F.col(id_col).alias("id")).distinct(), "id")

    def histogram(rows: DataFrame) -> list[tuple]:
        return [tuple(r) for r in rows.select(
            "stratum", F.explode(F.create_map(*[x for r in RULES for x in (F.lit(r), F.col(r))])).alias("rule", "value"))
            .groupBy("stratum", "rule", "value").count().collect()]

    tails = commonness(histogram(values))
    limits = defaultdict(dict)
    # the doubt is shared out over all strata, those without ratings too
    by_rule = histogram(rated)
    doubt_each = doubt / max(len(tails), 1)
    for (stratum, rule), value in cutoffs(by_rule, share, doubt_each * len({s for s, *_ in by_rule})).items():
        limits[stratum][rule] = value

    def with_tails(rows: DataFrame, least: dict) -> DataFrame:
        table = spark.createDataFrame(
            [(s, least.get(s), *[limits[s].get(r) for r in RULES], *[tails[s][r] for r in RULES]) for s in tails],
            "for_stratum string, least_common int, " + ", ".join(f"most_{r} int" for r in RULES) + ", "
            + ", ".join(f"tail_{r} array<int>" for r in RULES))
        return (rows.join(F.broadcast(table), F.col("stratum").eqNullSafe(F.col("for_stratum")), "left")
                .withColumn("common", F.least(*[F.get(f"tail_{r}", F.col(r)) for r in RULES])))

    few = [s for s in tails if not limits[s]]
    least = joint_cutoffs([tuple(r) for r in with_tails(rated, {}).groupBy("stratum", "common").count().collect()],
                          few, share, doubt_each) if few else {}
    passed = " and ".join(["coalesce(common >= least_common, true)", *[f"coalesce({r} <= most_{r}, true)" for r in RULES]])
    return with_tails(values, least).select(F.col("id").alias(id_col), *COUNTS, F.expr(passed).alias("passed"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, the fixed length and repetition rules, and the verdict of the calibrated rules."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    failed = "(n_words < 20 or 100 * n_repeat_words > 30 * n_words)"
    return apply_rules(read_table(spark, folder, "documents"), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(failed).alias("base_failed"), F.expr(f"not {failed} and passed").alias("kept"))
