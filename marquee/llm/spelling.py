"""Groups of spelling variants: words one edit apart, each led to its most common form.

Two words one edit apart agree before and after the part that holds the edit.
Cut into a few parts, they therefore share everything but one part, and Spark
brings together the words that do.  Each such group is a sorted list.  A word is
compared with the list by filling the edit matrix row by row, only the three
cells around the diagonal: the rows of the letters that the next word shares
with the last one are kept, and once a prefix is more than one edit away, all
words that begin with it are skipped.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import chunks
from marquee.session import ship_package
from marquee.sources.scratch import StagedTables

PARTS = 4
ROWS_AT_ONCE = 50_000
WORDS_AT_ONCE = 400_000
WORDS_PER_TASK = 10_000
#: Letters from A to Z and from U+00C0 to U+00FF, in UTF-8.
LATIN_WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of Latin letters occurs in all texts, A to Z in lower case: word, n."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in chunks(batches, "text"):
            texts = batch.column("text").drop_null().cast(pa.binary()).to_pylist()
            found.update(LATIN_WORD.findall(b"\n".join(texts).translate(LOWER)))
            if len(found) > WORDS_AT_ONCE:
                yield _batch(found.items(), word=pa.binary(), n=pa.int64())
                found = Counter()
        yield _batch(found.items(), word=pa.binary(), n=pa.int64())

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")))


def _batch(rows: Iterable[tuple], **columns: pa.DataType) -> pa.RecordBatch:
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(values, columns.values())], names=list(columns))


def shared_length(a: str, b: str, start: int = 0) -> int:
    """How many characters two words begin with in common, given that they share ``start``."""
    end = min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    return start


def near_pairs(words: list[str], start: int) -> Iterator[tuple[int, int]]:
    """Places of the words exactly one edit apart in a sorted list, each pair once.

    The words are distinct and share their first ``start`` characters.
    """
    shared = [0, *(shared_length(a, b, start) for a, b in pairwise(words))]
    shorter = [len(words)] * len(words)  # where words begin that share less with the one before them
    for i in range(len(words) - 2, -1, -1):
        k = i + 1
        while k < len(words) and shared[k] >= shared[i]:
            k = shorter[k]
        shorter[i] = k
    for k, query in enumerate(words):
        size, letters = len(query), query + "\0\0"
        rows = {start: (1, 0, 1)}
        i, depth = k + 1, start
        while i < len(words):
            word = words[i]
            depth = min(depth, shared[i])
            before, level, after = rows[depth]
            while depth < len(word):
                letter = word[depth]
                before = min(before + (letter != letters[depth - 1]), level + 1)
                level = min(level + (letter != letters[min(depth, size)]), after + 1, before + 1)
                after = min(after + (letter != letters[min(depth + 1, size)]), level + 1)
                depth += 1
                if before > 1 and level > 1 and after > 1:
                    break
                rows[depth] = before, level, after
            else:
                if abs(size - len(word)) < 2 and rows[depth][size - len(word) + 1] == 1:
                    yield k, i
                i += 1
                continue
            i += 1
            while i < len(words) and shared[i] >= depth:
                i = shorter[i]


def _shared_parts(word: Column) -> Column:
    """The groups of a word: shorter length, part that differs, where it starts and ends, and the rest."""
    groups = []
    for longer in (0, 1):
        length = F.length(word) - longer
        for part in range(PARTS):
            start, end = F.floor(length * part / PARTS).cast("int"), F.floor(length * (part + 1) / PARTS).cast("int")
            tail = length - end
            groups.append(F.struct(
                length.alias("length"), F.lit(part).alias("part"), start.alias("start"), end.alias("end"),
                F.concat(F.substring(word, F.lit(1), start),
                         F.substring(word, F.length(word) - tail + 1, tail)).alias("rest")))
    return F.array(*groups)


def near_words(words: DataFrame) -> DataFrame:
    """Words exactly one edit apart, each pair in both directions: word, near, near_n.

    ``words`` holds distinct words with their counts ``n``.
    """
    ship_package(words.sparkSession)
    key = ["length", "part", "rest"]
    tasks = 1 + words.count() // WORDS_PER_TASK  # comparing takes time, not space, so sizes in bytes don't tell
    dealt = (words.select("word", "n", F.explode(_shared_parts(F.col("word"))).alias("group"))
             .select("group.*", "word", "n").repartition(tasks, *key).sortWithinPartitions(*key, "word"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["length", "part", "rest", "start", "end", "word", "n"]
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names)))
        found = []
        for (length, part, _, start, end), group in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
            group = [row[5:] for row in group]
            if len(group) < 2:
                continue
            for a, b in near_pairs([word for word, _ in group], start):
                # a pair can share several groups: the one of its shorter word and first difference counts
                one, other = group[a][0], group[b][0]
                if length == min(len(one), len(other)) and (part == PARTS - 1 or shared_length(one, other, start) < end):
                    found += [(group[a][0], *group[b]), (group[b][0], *group[a])]
            if len(found) > ROWS_AT_ONCE:
                yield _batch(found, word=pa.string(), near=pa.string(), near_n=pa.int64())
                found = []
        yield _batch(found, word=pa.string(), near=pa.string(), near_n=pa.int64())

    return dealt.mapInArrow(scan, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """The common form of each word, and the word where the chain of forms ends.

    Words are runs of Latin letters, A to Z in lower case, of at least
    ``min_length`` characters and ``min_count`` occurrences in all texts; null and
    empty texts have none.  A word's form is the most frequent word one edit away,
    the first in code-point order if several are, provided that it is at least
    ``ratio`` times as frequent.  Returns word, form (null if none), root (the word
    itself if it has no form), n, n_near (words one edit away) and form_n.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, or chains of them would not end")
    tables = StagedTables(docs.sparkSession, "spelling")
    kept = tables.write(word_counts(docs, text_col).where(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = near_words(kept).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= ratio * F.col("n")
    forms = tables.write(kept.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.rank")).alias("form_n")),
        "forms")
    # Each round doubles how far a word sees along its chain.  Counts double with every
    # step of a chain, so there are few rounds.
    steps, done = forms.where("form is not null").select("word", F.col("form").alias("root")), False
    turn = 0
    while not done:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = tables.write(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
        if turn:
            tables.drop(f"roots-{turn - 1}")
        done, steps, turn = joined.where("moved").isEmpty(), joined.drop("moved"), turn + 1
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
