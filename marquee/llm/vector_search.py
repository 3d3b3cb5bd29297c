"""Exact nearest vectors by inner product, found by branch and bound over blocks of dimensions.

Candidates are dealt into slices and queries into bands, both bounded in size,
and every slice meets every band in one task.  There the candidates lie
dimension by dimension.  Scores grow one block of dimensions at a time; after
each block, a candidate stays only if its score so far plus the most that the
remaining dimensions can add (the product of the remaining lengths) reaches
the worst score that some query would still keep.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import ship_package
from marquee.sources.tables import read_table

SCALE = 1024.0
LONGEST = 2.0 ** 31  # the product of two shorter vectors fits a long
VALUES_PER_CELL = 1 << 23
DIMENSIONS_PER_BLOCK = 16
QUERIES_AT_ONCE = 64
CANDIDATES_AT_ONCE = 8192


def whole_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Scaled components rounded down, one row per vector; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    sizes = np.asarray(pa.compute.list_value_length(lists), np.int64)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(
        SCALE * np.asarray(lists.flatten(), np.float64))
    return matrix


def _lengths_left(matrix: np.ndarray, starts: range) -> np.ndarray:
    """Length of what remains of each row from each of the starts on."""
    return np.array([np.sqrt(np.square(matrix[:, s:]).sum(axis=1)) for s in starts])


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query's position, candidate's id, score) of the k best candidates of each query."""
    width = max(queries.shape[1], candidates.shape[1], 1)
    queries, candidates = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, candidates))
    starts = range(0, width, DIMENSIONS_PER_BLOCK)
    query_left, left = _lengths_left(queries, starts), _lengths_left(candidates, starts)
    longest = query_left[0].max(initial=0) * left[0].max(initial=0)
    kind = np.float64 if longest < 2 ** 52 else np.int64
    queries, columns = queries.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
    lowest = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
    found = []
    for q in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(q, q + QUERIES_AT_ONCE)
        own = query_ids[some]
        worst = np.full(len(own), lowest, kind)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
        for c in range(0, len(ids), CANDIDATES_AT_ONCE):
            alive = np.arange(c, min(c + CANDIDATES_AT_ONCE, len(ids)))
            scores = np.zeros((len(own), len(alive)), kind)
            for block, start in enumerate(starts):
                reach = scores + query_left[block][some, None] * left[block][alive] * (1 + 1e-9) + 1
                stays = (reach >= worst[:, None]).any(axis=0)
                alive, scores = alive[stays], scores[:, stays]
                dims = slice(start, start + DIMENSIONS_PER_BLOCK)
                scores += queries[some, dims] @ columns[dims, alive]
            scores[own[:, None] == ids[alive]] = lowest
            if len(alive) > k:
                worst = np.maximum(worst, np.partition(scores, -k, axis=1)[:, -k])
            row, place = np.nonzero((scores >= worst[:, None]) & (scores > lowest))
            row, match, score = (np.concatenate(x) for x in zip(best, (row, ids[alive[place]], scores[row, place])))
            order = np.lexsort((match, -score, row))
            row, match, score = row[order], match[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            full = rank == k - 1
            worst[row[full]] = score[full]
            best = tuple(x[rank < k] for x in (row, match, score))
        found.append((best[0] + q, best[1], best[2].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def matches_of_any_length(query_ids: np.ndarray, queries: pa.ChunkedArray, ids: np.ndarray, candidates: pa.ChunkedArray,
                          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`best_matches`, with pairs that may leave the range of a long worked out in exact integers."""
    with np.errstate(over="ignore"):
        asked, given = whole_vectors(queries), whole_vectors(candidates)
        long_asked, long_given = (~(np.square(m).sum(axis=1) < LONGEST ** 2) for m in (asked, given))
    found = [[], [], []]

    def keep(q: np.ndarray, rows: tuple[np.ndarray, ...]) -> None:
        for column, values in zip(found, (q[rows[0]], *rows[1:])):
            column.append(values)

    short_asked, short_given = np.flatnonzero(~long_asked), np.flatnonzero(~long_given)
    keep(short_asked, best_matches(query_ids[short_asked], asked[short_asked], ids[short_given], given[short_given], k))
    for q in np.flatnonzero(long_asked | long_given.any()):
        query = [exact_floor(x) for x in queries[int(q)].as_py()]
        scores = []
        for c in range(len(ids)) if long_asked[q] else np.flatnonzero(long_given):
            score = sum(a * exact_floor(x) for a, x in zip(query, candidates[int(c)].as_py()))
            if ids[c] != query_ids[q] and abs(score) < 1 << 63:
                scores.append((-score, int(ids[c])))
        best = heapq.nsmallest(k, scores)
        keep(np.array([q]), (np.zeros(len(best), np.int64), np.array([i for _, i in best], np.int64),
                             np.array([-s for s, _ in best], np.int64)))
    return tuple(np.concatenate(column) for column in found)


def exact_floor(x: float) -> int:
    """``SCALE * x`` rounded down, for any finite x."""
    return int(SCALE) * int(x) if abs(x) > 2.0 ** 60 else math.floor(SCALE * x)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components are scaled by 1024 and rounded down first, so scores are whole
    numbers.  Returns ``query_id, rank, <id_col>, score``; ties go to the
    smaller id.  Rows with the query's id are not its candidates; a repeated
    candidate row counts each time, a repeated query row is answered once.
    Rows without an id or a vector take no part, nor do vectors with a null or
    non-finite component.  A pair whose score does not fit a long is left out.
    Vectors of different dimensions compare as if the shorter ended in zeros.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = "id is not null and not exists(v, x -> x is null or isnan(x) or abs(cast(x as double)) = double('infinity'))"
    rows, asked = (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(usable)
                   for df in (vectors, queries))
    asked = asked.distinct().withColumn("query", F.xxhash64("id", "v"))
    values = "coalesce(sum(cast(greatest(size(v), 1) as long)), 0) as n"
    slices = max(math.ceil(rows.selectExpr(values).first().n / VALUES_PER_CELL), spark.sparkContext.defaultParallelism)
    bands = max(math.ceil(asked.selectExpr(values).first().n / VALUES_PER_CELL), 1)

    def search(table: pa.Table, others: pa.Table) -> pa.Table:
        row, match, score = matches_of_any_length(
            np.asarray(table["id"], np.int64), table["v"], np.asarray(others["id"], np.int64), others["v"], k)
        return pa.table({"query_id": table["id"].take(pa.array(row)), "query": table["query"].take(pa.array(row)),
                         "match": pa.array(match), "score": pa.array(score)})

    cell = ["slice", "band"]
    left = asked.selectExpr("id", "v", "query", f"explode(sequence(0, {slices - 1})) as slice",
                            f"cast(pmod(query, {bands}) as int) as band")
    right = rows.selectExpr("id", "v", f"cast(pmod(xxhash64(id, v), {slices}) as int) as slice",
                            f"explode(sequence(0, {bands - 1})) as band")
    best = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(
        search, "query_id long, query long, match long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "match")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("match").alias(id_col), "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
