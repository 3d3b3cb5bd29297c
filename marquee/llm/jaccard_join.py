"""Join of near-duplicate texts by the Jaccard index of their word n-grams.

The result is exact: texts whose n-gram sets reach the threshold are linked,
no others are.

1. Texts with the same set form one class, so exact copies cost nothing more.
2. A set with too many n-grams that no other set has cannot be linked with any.
   This rules out nearly all texts without near copies, so what follows grows
   with the near copies and not with chance matches in the whole corpus.
3. Each remaining set is cut by hash ranges into more segments than two linked
   sets can differ in elements, so two linked sets agree on a whole segment.
   Sets that share one form a block; blocks are small because unrelated texts
   hardly ever agree on a whole segment, even if they share a passage.  Blocks
   that chance matches have made large are taken apart by cutting anew.
4. Within a block the sets are stored in a prefix tree, rarest n-grams first,
   which is joined with itself level by level: the overlap of a shared prefix
   is counted once for all sets below it, and a pair of subtrees is dropped
   when the n-grams that remain cannot lift it to the threshold.  Large blocks
   are dealt out as pairs of slices.
5. Each task returns one edge per set, never the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import Words, chunks, mix, shingle_sets
from marquee.operators.components import component_labels
from marquee.operators.joins import join_few
from marquee.session import ship_package
from marquee.sources.scratch import StagedTables
from marquee.sources.tables import read_table

SIGNATURES_PER_BUCKET = 1_000_000
MARKS_PER_BUCKET = 2_000_000
SHINGLES_PER_SLICE = 500_000
SETS_PER_SLICE = 10_000
LEVEL_WORDS = 16
SPARE_SHARE = 6
PAIRS_AT_ONCE = 1 << 20


@lru_cache(maxsize=None)
def _class_bounds(percent: int, upto: int) -> np.ndarray:
    """Smallest set size of each size class; linked sets lie in equal or adjacent classes."""
    bounds = [1]
    while bounds[-1] <= upto:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def _segments(shingles: np.ndarray, rarity: np.ndarray, size_class: int, largest: int, percent: int) -> np.ndarray:
    """Signatures of the set's segments among sets of at most ``largest`` elements.

    Linked sets differ in at most ``differ`` elements.  Each set leaves out
    ``spare`` segments of its choice, and the ``2 * spare`` extra ones make up
    for it: the least telling ones, empty or made up of common passages.
    """
    differ = 2 * largest * (100 - percent) // (100 + percent)
    if differ == 0:
        return np.zeros(0, np.uint64)
    spare = (differ + 1) // SPARE_SHARE
    k = differ + 1 + 2 * spare
    edges = np.searchsorted(shingles >> np.uint64(32), (np.arange(1, k, dtype=np.uint64) << np.uint64(32)) // np.uint64(k))
    edges = np.concatenate(([0], edges, [len(shingles)]))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)))
    signatures = mix((sums[edges[1:]] - sums[edges[:-1]]) ^ mix(np.arange(k, dtype=np.uint64) + np.uint64(size_class << 40)))
    if spare:
        telling = np.concatenate(([0.0], np.cumsum(rarity)))[edges]
        signatures = signatures[np.argsort(np.diff(telling), kind="stable")[spare:]]
    return signatures


def _digest(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    return shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)


def _describe(size: int):
    """Number of shingles and digest of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = list(shingle_sets(Words(batch.column("text"), lower=True), size))
            digests = np.array([_digest(s) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests[:, 0]), pa.array(digests[:, 1])], names=["id", "n_shingles", "d1", "d2"])
    return run


def _dealt(ids: list[int], sets: list[np.ndarray], percent: int, buckets: int) -> pa.RecordBatch:
    """Signatures of distinct sets, one row per bucket.

    Five bytes of a signature tell the million in a bucket apart; a chance
    match only adds a comparison.
    """
    if sets:
        _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rarity = 1 / seen[token]
    at, signatures = 0, [np.zeros(0, np.uint64)]
    for shingles in sets:
        n = len(shingles)
        bounds = _class_bounds(percent, 1 << max(10, (2 * n - 1).bit_length()))
        c = int(np.searchsorted(bounds, n, "right"))
        signatures.append(np.concatenate([
            _segments(shingles, rarity[at:at + n], k, int(bounds[k]) - 1, percent) for k in (c, c + 1)]))
        at += n
    flat = np.concatenate(signatures)
    owners = np.repeat(np.array(ids, np.int64), [len(s) for s in signatures[1:]])
    bucket = ((flat >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    short = flat[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    edges = [*first.tolist(), len(order)]
    return pa.RecordBatch.from_arrays(
        [pa.array(present), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(owners[order])),
         pa.array([short[s:e].tobytes() for s, e in zip(edges, edges[1:])], pa.binary())],
        names=["bucket", "ids", "signatures"])


def _looked_up(percent: int) -> int:
    """How many of 256 shingles are looked up in other sets.

    A set is ruled out by (100 - percent) % of its shingles, so three times as many are enough to look at.
    """
    return min(256, 768 * (100 - percent) // 100)


def _by_bucket(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with lists of what belongs to its range of the ascending ``keys``."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    present, first = np.unique(bucket, return_index=True)
    edges = pa.array(np.append(first, len(keys)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(present), *[pa.ListArray.from_arrays(edges, pa.array(c)) for c in columns.values()]],
        names=["bucket", *columns])


def _deal_shingles(size: int, percent: int, buckets: int):
    """Shingles to look up, by bucket, each with the digest of its set.

    One that several sets of a batch have is dealt once, with 0 for a digest, so common passages do not pile up.
    Four bytes tell shingles of a bucket apart; two taken for one only keep a set that might have been ruled out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for part in chunks(iter([batch]), "text"):
                for shingles in shingle_sets(Words(part.column("text"), lower=True), size):
                    sets.setdefault(int(shingles.sum(dtype=np.uint64)),
                                    shingles[(shingles & np.uint64(255)) < np.uint64(_looked_up(percent))])
            flat = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            owners = np.repeat(np.array(list(sets), np.uint64), [len(s) for s in sets.values()])
            flat, first, seen = np.unique(flat, return_index=True, return_counts=True)
            yield _by_bucket(flat, buckets, marks=flat.astype(np.uint32).view(np.int32),
                             owners=np.where(seen == 1, owners[first], np.uint64(0)).view(np.int64))
    return run


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([np.asarray(c.flatten()) for c in table.column(column).chunks])


def _lone_in_bucket(buckets: int):
    """How many shingles of a bucket each set has to itself, by range of the sets' digests."""
    def run(table: pa.Table) -> pa.Table:
        marks, owners = _flat(table, "marks"), _flat(table, "owners").view(np.uint64)
        order = np.lexsort((owners, marks))
        marks, owners = marks[order], owners[order]
        first = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1])))
        last = np.append(first[1:], len(marks)) - 1
        lone = owners[first][owners[first] == owners[last]]
        sets, count = np.unique(lone[lone != 0], return_counts=True)
        return pa.Table.from_batches([_by_bucket(sets, buckets, owners=sets.view(np.int64), lone=count.astype(np.int32))])
    return run


def _lone_in_all(table: pa.Table) -> pa.Table:
    sets, which = np.unique(_flat(table, "owners"), return_inverse=True)
    return pa.table({"d1": sets, "lone": np.bincount(which, _flat(table, "lone"), len(sets)).astype(np.int64)})


def linkable_sets(source: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``classes`` (d1, n_shingles and others) without those that cannot be linked with another.

    Linked sets have ``percent`` % of either set in common, so a set with more than the
    rest to itself has no link.  ``source`` holds the texts (id, text).
    """
    count = classes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(source.sparkSession.sparkContext.defaultParallelism,
                  count * _looked_up(percent) // 256 // MARKS_PER_BUCKET + 1)
    lone = (source.where("id is not null").mapInArrow(
                _deal_shingles(size, percent, buckets), "bucket int, marks array<int>, owners array<long>")
            .groupBy("bucket").applyInArrow(_lone_in_bucket(buckets), "bucket int, owners array<long>, lone array<int>")
            .groupBy("bucket").applyInArrow(_lone_in_all, "d1 long, lone long"))
    return (classes.join(lone, "d1", "left")
            .where(100 * F.coalesce("lone", F.lit(0)) <= (100 - percent) * F.col("n_shingles")).drop("lone"))


def _deal_sets(step: int, percent: int, buckets: int):
    """Signatures of sets, cut at other places in each step and compared within their block only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = mix(np.asarray(batch.column("block")).astype(np.uint64) + np.uint64(step << 48))
            sets = [np.sort(mix(np.asarray(s.values).view(np.uint64) ^ salt))
                    for s, salt in zip(batch.column("shingles"), salts)]
            yield _dealt(batch.column("id").to_pylist(), sets, percent, buckets)
    return run


def _shared_signatures(table: pa.Table) -> pa.Table:
    """Edges from each set to the smallest id that shares one of its signatures."""
    ids = np.concatenate([np.asarray(c.flatten()) for c in table.column("ids").chunks])
    short = np.frombuffer(b"".join(table.column("signatures").to_pylist()), np.uint8).reshape(-1, 5)
    signatures = np.pad(short, ((0, 0), (0, 3))).view("<u8").ravel()
    order = np.lexsort((ids, signatures))
    ids, signatures = ids[order], signatures[order]
    first = np.concatenate(([True], signatures[1:] != signatures[:-1]))
    leader = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    edges = np.unique(np.stack((ids, leader), axis=1)[ids != leader], axis=0)
    return pa.table({"u": edges[:, 0], "v": edges[:, 1]})


def _sets(size: int):
    """Shingle sets of candidate texts; rows whose text is not the class's own are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = list(shingle_sets(Words(batch.column("text"), lower=True), size))
            digest = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                pa.array(np.concatenate(sets).view(np.int64)))
            kept = pa.array(digest == np.asarray(batch.column("d1")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "shingles"]).filter(kept)
    return run


def _expand(a, b, first, count, steps, start, stop):
    """Pairs of children number ``start`` to ``stop`` of the node pairs (a, b); for a node with itself each pair once.

    ``steps`` counts the pairs of children up to each node pair, so that one pair of large nodes can be cut too.
    """
    number = np.arange(start, stop)
    pair = np.searchsorted(steps, number, "right")
    x, y = a[pair], b[pair]
    k = number - (steps[pair] - count[x] * count[y])
    same, width = x == y, count[y]
    x, y = first[x] + k // width, first[y] + k % width
    once = ~same | (x <= y)
    return pair[once], x[once], y[once]


def tree_join(sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``linked_pairs`` at once."""
    found = list(linked_pairs(sets, side, percent))
    return tuple(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (x, y) of sets with a Jaccard index of ``percent`` or more, in pieces.

    With one value in ``side`` all sets are compared; with two, only sets of
    different sides.  The pairs of one piece go down the tree before the next
    piece is made, so memory does not grow with the number of pairs.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[token] > 1
    place = np.empty(len(seen), np.int64)
    place[np.argsort(seen, kind="stable")] = np.arange(len(seen))
    place -= int((seen == 1).sum())
    owner, column = owner[shared], place[token[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left = np.bincount(owner, minlength=m)
    hopeful = 100 * left >= percent * sizes
    width = 64 * LEVEL_WORDS

    node = np.unique(side, return_inverse=True)[1]
    nodes = int(node.max()) + 1
    root = (np.array([0]), np.array([nodes - 1]), np.zeros(1, np.int64))
    node = np.where(hopeful, node, -1)
    levels = -(-int(column[-1] + 1) // width) if len(column) else 0
    tree = []
    for level in range(levels + 1):
        lo, hi = np.searchsorted(column, [level * width, (level + 1) * width])
        bits = np.zeros((m, LEVEL_WORDS), np.uint64)
        if level < levels:
            c = column[lo:hi] - level * width
            np.bitwise_or.at(bits, (owner[lo:hi], c >> 6), np.uint64(1) << (c & 63).astype(np.uint64))
            left = left - np.bincount(owner[lo:hi], minlength=m)
            content = mix((bits * mix(np.arange(1, LEVEL_WORDS + 1, dtype=np.uint64))).sum(axis=1, dtype=np.uint64))
        else:
            content = np.arange(m, dtype=np.uint64)
        live = np.flatnonzero(node >= 0)
        live = live[np.lexsort((content[live], node[live]))]
        new = np.ones(len(live), bool)
        new[1:] = (node[live][1:] != node[live][:-1]) | (content[live][1:] != content[live][:-1])
        child, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        if not len(heads):
            return
        parents = node[live[heads]]
        count = np.bincount(parents, minlength=nodes)
        first = np.cumsum(count) - count
        node[live] = child
        nodes = len(heads)
        bits = bits[live[heads]]
        filled = bits.any(axis=1)
        tree.append((count.astype(np.int32), first.astype(np.int32), np.where(filled, np.cumsum(filled), 0).astype(np.int32),
                     np.concatenate((np.zeros((1, LEVEL_WORDS), np.uint64), bits[filled])),
                     np.minimum.reduceat(sizes[live], heads).astype(np.int32),
                     np.maximum.reduceat(left[live], heads).astype(np.int32)))

    waiting = [(0, root, 0)]
    while waiting:
        level, (a, b, overlap), start = waiting.pop()
        if level > levels:
            x, y = live[a], live[b]
            yield x[x != y], y[x != y]
            continue
        count, first, row, bits, smallest, most_left = tree[level]
        count, first = count.astype(np.int64), first.astype(np.int64)
        steps = np.cumsum(count[a] * count[b])
        kept, held = [], 0
        while start < steps[-1] and held < PAIRS_AT_ONCE:
            stop = min(start + PAIRS_AT_ONCE, int(steps[-1]))
            pair, x, y = _expand(a, b, first, count, steps, start, stop)
            both = overlap[pair]
            for w in range(LEVEL_WORDS if len(bits) > 1 else 0):
                both = both + np.bitwise_count(bits[row[x], w] & bits[row[y], w])
            possible = both + np.minimum(most_left[x], most_left[y])
            alive = (100 + percent) * possible >= percent * (smallest[x].astype(np.int64) + smallest[y])
            kept.append((x[alive], y[alive], both[alive]))
            start, held = stop, held + int(alive.sum())
        if start < steps[-1]:
            waiting.append((level, (a, b, overlap), start))
        if held:
            waiting.append((level + 1, tuple(np.concatenate(part) for part in zip(*kept)), 0))


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        if table.column("i")[0] != table.column("j")[0] and len(table.column("slice").unique()) == 1:
            table = table.slice(0, 0)  # the other slice is empty, and this one has a cell of its own
        _, once = np.unique(np.asarray(table.column("id")), return_index=True)
        table = table.take(pa.array(once))
        ids, weight = np.asarray(table.column("id")), np.asarray(table.column("weight"))
        sets = [np.asarray(s.values).view(np.uint64) for s in table.column("shingles")]
        own = np.asarray(table.column("slice"))
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x, y in linked_pairs(sets, own, percent) if sets else ():
            np.add.at(links, x, weight[y])
            np.add.at(links, y, weight[x])
            while (apart := label[x] != label[y]).any():
                x, y = x[apart], y[apart]
                np.minimum.at(label, np.maximum(label[x], label[y]), np.minimum(label[x], label[y]))
                while (label[label] != label).any():
                    label = label[label]
        linked = links > 0
        return pa.table({"u": ids[linked], "v": ids[label[linked]], "links": links[linked]})
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of lower-cased word n-grams are similar.

    Two texts are linked when 100 * intersection >= ``percent`` * union of
    their sets (``percent`` from 50 to 100); a group is all texts that links
    reach.  Returns one row per input row: ``id_col``, n_shingles, component_id
    (the smallest id of the group) and n_links (texts linked directly).  A text
    with fewer words than ``shingle_words`` is one shingle; a null, empty or
    blank text is linked with nothing.  Rows that repeat an id count as one
    node of the graph; a row without an id has no component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = StagedTables(spark, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = tables.write(source.mapInArrow(
        _describe(shingle_words), "id long, n_shingles long, d1 long, d2 long"), "described")

    classes = tables.write(described.where("id is not null and n_shingles > 0").groupBy("d1", "d2").agg(
        F.min("id").alias("rep"), F.count("*").alias("weight"), F.first("n_shingles").alias("n_shingles")), "classes")
    firsts = tables.write(linkable_sets(
        source, classes.select(F.col("rep").alias("id"), "d1", "weight", "n_shingles"), shingle_words, percent), "linkable")
    sets = tables.write(join_few(source, firsts.select("id", "d1"), "id").select("id", "text", "d1")
                        .mapInArrow(_sets(shingle_words), "id long, shingles array<long>"), "sets")
    shingles = firsts.agg(F.sum("n_shingles")).first()[0] or 0

    def linked(apart: DataFrame, step: int, count: int) -> DataFrame:
        """(id, block) of the sets that share signatures with another of their block, for ``count`` shingles in all."""
        # about (100 - percent) / (100 + percent) * 5 signatures per shingle
        buckets = max(spark.sparkContext.defaultParallelism,
                      5 * count * (100 - percent) // (100 + percent) // SIGNATURES_PER_BUCKET + 1)
        labels = component_labels(
            apart.mapInArrow(_deal_sets(step, percent, buckets), "bucket int, ids array<long>, signatures binary")
            .groupBy("bucket").applyInArrow(_shared_signatures, "u long, v long"))
        return labels.select(F.col("node").alias("id"), F.col("component").alias("block")).unionByName(
            labels.select(F.col("component").alias("id"), F.col("component").alias("block")).distinct())

    members = tables.write(firsts.join(linked(
        sets.select("id", F.lit(0).cast("long").alias("block"), "shingles"), 0, shingles), "id"), "members-0")
    # A long chain of chance matches can join many unrelated sets into one block.  Linked sets share a
    # segment wherever the cuts lie, so new cuts take such a block apart and keep what belongs together.
    step, before = 0, None
    while True:
        sizes = members.groupBy("block").agg(F.sum("n_shingles").alias("shingles"))
        large = sizes.where(F.col("shingles") > SHINGLES_PER_SLICE)
        heavy = large.agg(F.sum("shingles")).first()[0] or 0
        if not heavy or (before and heavy > 0.8 * before):
            break
        step, before = step + 1, heavy
        apart = sets.join(members.join(large, "block").select("id", "block"), "id").select("id", "block", "shingles")
        members = tables.write(members.join(large, "block", "left_anti").unionByName(
            members.drop("block").join(linked(apart, step, heavy), "id")), f"members-{step}")

    slices = members.groupBy("block").agg(
        F.greatest(F.sum("n_shingles") / F.lit(SHINGLES_PER_SLICE), F.count("*") / F.lit(SETS_PER_SLICE)).cast("int").alias("last"),
        F.count("*").alias("sets"))
    placed = members.join(slices.where("sets > 1"), "block").select("id", "block", "weight", "last")
    dealt = (sets.join(placed, "id").withColumn("slice", F.pmod(F.xxhash64("id"), F.col("last") + 1).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
             .select("id", "weight", "shingles", "slice", "block",
                     F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j")))
    links = tables.write(dealt.groupBy("block", "i", "j").applyInArrow(
        _links(percent), "u long, v long, links long"), "links")
    tables.drop("sets")
    tables.drop("linkable")
    for done in range(step + 1):
        tables.drop(f"members-{done}")

    groups = component_labels(links.select("u", "v"))
    degrees = links.groupBy("u").agg(F.sum("links").alias("links"))
    labelled = (classes.join(groups, classes.rep == groups.node, "left")
                .join(degrees, F.col("rep") == F.col("u"), "left")
                .select("d1", "d2", F.coalesce("component", "rep").alias("component_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links")))
    return (described.join(labelled, ["d1", "d2"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id")))
                    .otherwise(F.col("id")).alias("component_id"),
                    F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("links"))
                    .otherwise(F.lit(0)).cast("long").alias("n_links")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, all columns kept.

    Of rows that share an id one is kept; rows without an id all stay.
    """
    groups = StagedTables(docs.sparkSession, "groups").write(near_duplicates(docs, id_col, text_col), "groups")
    kept = docs.join(groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct(), id_col, "left_anti")
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    if repeated.isEmpty():
        return kept.select(docs.columns)
    return kept.join(repeated, id_col, "left_anti").unionByName(
        kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])).select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by nearly equal sets of three-word shingles (Jaccard index 0.9)."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=90)
