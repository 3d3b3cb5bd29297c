"""Licence notices in texts, recognised by the Dice coefficient of word bigrams.

A text's lines, sentences and paragraphs are each compared with the passages
of known licences.  Case and punctuation don't count.  Sizes alone rule out
most passages: two bags of bigrams can only be similar if neither is much
larger than the other, and if enough of the part is licence wording at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.license_texts import LICENSE_PASSAGES
from marquee.llm.words import Words, chunks, window_hashes
from marquee.session import ship_package
from marquee.sources.tables import read_table

#: Letters in lower case, digits and bytes beyond ASCII stay; all else separates words.
NORMAL = np.array([ord(c.lower()) if c.isalnum() else 0x20 for c in map(chr, range(128))]
                  + list(range(128, 256)), np.uint8)
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?;:"))
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Templates:
    """Bigram counts of each licence's passages, by size."""

    def __init__(self, passages: Mapping[str, list[str]], threshold: float):
        self.threshold = threshold
        names = [name for name, texts in passages.items() for _ in texts]
        words = Words(pa.array([t for texts in passages.values() for t in texts], pa.string()), table=NORMAL)
        pairs = window_hashes(words.hashes(), 2)
        self.bags = [(max(count - 1, 0), name, Counter(pairs[first:first + max(count - 1, 0)].tolist()))
                     for name, first, count in zip(names, words.first, words.count)]
        self.pairs = np.unique(np.array([p for *_, bag in self.bags for p in bag], np.uint64))
        #: The smaller of two similar bags has at least this share of the larger one's size.
        self.least = threshold / (2 - threshold)

    def best(self, pairs: np.ndarray) -> tuple[float, str] | None:
        """The most similar licence and its Dice coefficient; the first by name among equals."""
        n, bag, found = len(pairs), Counter(pairs.tolist()), []
        for size, name, other in self.bags:
            if size and self.least * size <= n <= size / self.least:
                dice = 2 * (bag & other).total() / (n + size)
                if dice >= self.threshold:
                    found.append((-dice, name))
        return (-min(found)[0], min(found)[1]) if found else None


def find_licenses(texts: pa.Array, templates: Templates) -> list[tuple[int, str, float, int, int]]:
    """(text's position, licence, Dice coefficient, start, end in code points); no two overlap."""
    words = Words(texts, table=NORMAL)
    n = len(words.start)
    if n < 2 or not len(templates.pairs):
        return []
    pairs = window_hashes(words.hashes(), 2)
    place = np.minimum(np.searchsorted(templates.pairs, pairs), len(templates.pairs) - 1)
    known = np.concatenate(([0], np.cumsum(templates.pairs[place] == pairs)))
    breaks = np.concatenate(([0], np.cumsum(words.raw == 0x0A)))
    lines = breaks[words.start[1:]] - breaks[words.end[:-1]]
    after = np.append(words.raw, 0x20)
    sentence = SENTENCE_ENDS[after[words.end[:-1]]] & BLANKS[after[words.end[:-1] + 1]]
    new_text = words.row[1:] != words.row[:-1]
    parts = set()
    for begins in (lines > 0, lines > 1, sentence | (lines > 1)):
        first = np.append(0, np.flatnonzero(begins | new_text) + 1)
        last = np.append(first[1:], n)
        size = last - first - 1
        likely = (size > 0) & (known[last - 1] - known[first] >= templates.least * size)
        parts.update(zip(first[likely].tolist(), last[likely].tolist()))
    found = [(-match[0], first - last, first, last, match[1]) for first, last in parts
             if (match := templates.best(pairs[first:last - 1]))]
    starts = np.concatenate(([0], np.cumsum((words.raw & 0xC0) != 0x80))) if found else None
    taken, result = set(), []
    for dice, _, first, last, name in sorted(found):
        if taken.isdisjoint(range(first, last)):
            taken.update(range(first, last))
            row = int(words.row[first])
            base = starts[words.bounds[row]]
            result.append((row, name, -dice, int(starts[words.start[first]] - base), int(starts[words.end[last - 1]] - base)))
    return sorted(result)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  passages: Mapping[str, list[str]] = LICENSE_PASSAGES, threshold: float = 0.8) -> DataFrame:
    """Every licence notice in the texts, one row each.

    Returns ``id_col, license, similarity, start, end`` (code points, end
    exclusive).  Texts that are null, empty or without a notice give no row;
    repeated input rows give repeated results.  Of overlapping finds the most
    similar one counts, then the longest.  ``passages`` maps a licence's name to
    its notices and paragraphs; those of fewer than two words match nothing.
    """
    ship_package(docs.sparkSession)
    templates = Templates(passages, threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = find_licenses(batch.column("text"), templates)
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), *[pa.array(c, pa.int64()) for c in columns[3:]]],
                names=["id", "license", "similarity", "start", "end"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"id {kind}, license string, similarity double, start long, end long")
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents of a folder."""
    return scan_licenses(read_table(spark, folder, "documents"))
