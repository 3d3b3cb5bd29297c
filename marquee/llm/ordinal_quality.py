"""Quality classifier: ordinal regression on graded ratings over hashed text features.

A cumulative-link model shares one weight per hashed feature between all
grades and separates the grades by ordered thresholds.  Features are the
presence of words, of word beginnings (inflected and compounded forms), of
word endings with their punctuation, of letter-case shapes and of immediate
repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import Words, chunks, mix
from marquee.session import ship_package
from marquee.sources.tables import read_table

FEATURE_BITS = 18
BATCH, EPOCHS, STEP, DECAY = 64, 8, 1.0, 1e-3
LEAST_Z, LEAST_TEXTS = 3.0, 4
_KIND = np.zeros(256, np.int64)
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[128:] = 1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, flat, and the offsets of the texts."""
    words = Words(texts, lower=True)
    raw = Words(texts)
    if not len(words.row):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    start, end = words.start, words.end
    stop = np.where((end - start > 1) & (_KIND[words.data[end - 1]] == 0), end - 1, end)
    whole = words.span_hashes(start, stop)
    last = raw.data[end - 1].astype(np.int64)
    case = [_KIND[raw.data[np.minimum(start + k, end - 1)]] for k in range(3)]
    again = np.zeros(len(whole), np.int64)
    again[1:] = (whole[1:] == whole[:-1]) & (words.row[1:] == words.row[:-1])
    parts = [whole, words.span_hashes(start, np.minimum(start + 5, stop)),
             raw.span_hashes(np.maximum(start, end - 2), end),
             (case[0] + 4 * case[1] + 16 * case[2] + 64 * again + 128 * (_KIND[last] == 0)).astype(np.uint64)]
    numbers = np.concatenate([mix(p + np.uint64(k << 56)) >> np.uint64(64 - FEATURE_BITS)
                              for k, p in enumerate(parts)]).astype(np.int64)
    found = np.unique((np.tile(words.row, len(parts)) << FEATURE_BITS) | numbers)
    return found & ((1 << FEATURE_BITS) - 1), np.searchsorted(found >> FEATURE_BITS, np.arange(len(texts) + 1))


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def feature_strength(numbers: np.ndarray, grade_of: np.ndarray, grades: np.ndarray, top: int) -> np.ndarray:
    """How strongly each feature goes along with the grade: its largest correlation with "grade >= k".

    Features within the reach of chance get 0.  The values scale the inputs,
    so a few telling words outweigh the many common ones and the model cannot
    learn the rated texts by heart from their rare words.
    """
    size = 1 << FEATURE_BITS
    seen = np.bincount(numbers, minlength=size)
    strength = np.zeros(size)
    for k in range(1, top + 1):
        share = np.mean(grades >= k)
        expected = seen * share
        found = np.bincount(numbers[grade_of >= k], minlength=size)
        spread = np.sqrt(expected * (1 - share) * (1 - seen / (len(grades) + 1)) + 1e-9)
        z = np.abs(found - expected) / spread
        strength = np.maximum(strength, np.where(z > LEAST_Z, z, 0))
    return np.where(seen >= LEAST_TEXTS, strength, 0) / np.sqrt(len(grades) + 1)


def fit_weights(numbers: np.ndarray, offsets: np.ndarray, grades: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by stochastic gradient ascent with adaptive steps."""
    weights, seen = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-2)
    strength = feature_strength(numbers, np.repeat(grades, np.diff(offsets)), grades, top)
    share = np.array([(np.sum(grades < k) + 1) / (len(grades) + 2) for k in range(1, top + 1)])
    thresholds = np.log(share / (1 - share)) + 1e-3 * np.arange(top)
    moved = np.full(top, 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(grades))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            spans = [numbers[offsets[r]:offsets[r + 1]] for r in rows]
            spans = [s[strength[s] > 0] for s in spans]
            sizes = np.array([len(s) for s in spans])
            flat, row = np.concatenate(spans), np.repeat(np.arange(len(rows)), sizes)
            score = np.bincount(row, weights[flat] * strength[flat], minlength=len(rows))
            cuts = np.concatenate(([-np.inf], thresholds, [np.inf]))
            grade = grades[rows]
            upper, lower = _sigmoid(cuts[grade + 1] - score), _sigmoid(cuts[grade] - score)
            touched, place = np.unique(flat, return_inverse=True)
            slope = np.bincount(place, (upper + lower - 1)[row] * strength[flat]) - DECAY * weights[touched]
            seen[touched] += slope ** 2
            weights[touched] += STEP * slope / np.sqrt(seen[touched])
            inside = np.maximum(upper - lower, 1e-9)
            pull = np.zeros(top + 2)
            np.add.at(pull, grade + 1, upper * (1 - upper) / inside)
            np.add.at(pull, grade, -lower * (1 - lower) / inside)
            moved += pull[1:-1] ** 2
            thresholds = np.maximum.accumulate(thresholds + STEP * pull[1:-1] / np.sqrt(moved))
    return weights * strength, thresholds


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        numbers, offsets = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(numbers, pa.int32()))],
            names=["grade", "features"])


def _fit(top: int):
    def run(table: pa.Table) -> pa.Table:
        lists = table.column("features").combine_chunks()
        offsets = np.concatenate(([0], np.cumsum(np.asarray(pa.compute.list_value_length(lists), np.int64))))
        weights, thresholds = fit_weights(np.asarray(lists.flatten()), offsets,
                                          np.asarray(table.column("grade"), np.int64), top)
        return pa.table({"weights": [weights.astype("<f4").tobytes()], "thresholds": [thresholds.tolist()]})
    return run


def fit(docs: DataFrame, grades: DataFrame, top: int, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = 10_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit on ``max_rows`` graded documents at most, chosen by a hash of their id.

    ``grades`` has ``id_col`` and an integer grade from 0 to ``top``; other grades
    and nulls are ignored.  Returns None if no graded document is found.
    """
    ship_package(docs.sparkSession)
    chosen = (grades.where(F.col("grade").between(0, top) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("grade", "text")
            .mapInArrow(_featurize, "grade int, features array<int>").withColumn("model", F.lit("one")))
    model = rows.groupBy("model").applyInArrow(_fit(top), "weights binary, thresholds array<double>").first()
    return model and (np.frombuffer(model.weights, "<f4"), np.array(model.thresholds))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Expected grade of every document and the probability that it has the top grade.

    One row per input row, as ``id_col``, expected_grade and top_probability;
    both are null without a model.  A null text counts as empty.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    if model is None:
        return rows.select(id_col, F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("top_probability"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in chunks(batches, "text"):
            numbers, offsets = features(batch.column("text"))
            sums = np.concatenate(([0.0], np.cumsum(weights[numbers], dtype=np.float64)))
            total = sums[offsets[1:]] - sums[offsets[:-1]]
            above = _sigmoid(total[:, None] - thresholds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                names=[id_col, "expected_grade", "top_probability"])

    schema = T.StructType([docs.schema[id_col]]).add("expected_grade", "double").add("top_probability", "double")
    return rows.mapInArrow(run, schema)


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades from ratings, one point each for quality and for not being toxic; null if one is missing."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def with_verdict(scores: DataFrame) -> DataFrame:
    """Adds ``kept``: the top grade is the more likely outcome, or there is no model to judge by."""
    return scores.withColumn("kept", F.coalesce(F.col("top_probability") >= 0.5, F.lit(True)))


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents and whether to keep them, by a model fitted to the rated ones."""
    return with_verdict(score(docs, fit(docs, document_grades(labels), top=2)))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents to keep, with all their columns.  They pass through the scoring, so nothing is joined."""
    model = fit(docs, document_grades(labels), top=2)
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), "text")
    return with_verdict(score(whole, model, id_col="doc")).where("kept").select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document with a model fitted to the rated ones."""
    return graded(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
