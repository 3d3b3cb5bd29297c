"""Ranking over a whole table without a single-partition window.

``percent_rank()`` and ``ntile()`` over an unpartitioned window make Spark
move every row into one task.  Instead, positions are computed from counts:

1. Count rows per (value, tie-break bucket).  Buckets are ranges between
   quantiles of the tie-break column, so a value held by a third of all rows
   is still split into many window partitions, wherever the column's values lie.
2. A running sum over that small count table gives, for every cell, the
   rows that sort before it.  The table is broadcast back to the rows.
3. ``row_number()`` inside each (value, bucket) partition adds the offset
   within the cell.

Nulls in the ranked value sort above every value, as in SQL databases that
treat null as the largest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.decimals import rounded_ratio
from marquee.operators.joins import bounded_broadcast


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative whole numbers."""
    return ((a - a % b) / b).cast("long")


def _buckets(df: DataFrame) -> int:
    try:
        return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    except (TypeError, ValueError):
        return 200


def value_counts(df: DataFrame, value: str) -> DataFrame:
    """Per distinct value (null included): cnt, below (rows sorting lower) and n."""
    w = Window.orderBy(F.col("_null").asc(), F.col(value).asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    counts = df.groupBy(F.col(value).isNull().alias("_null"), F.col(value)).agg(
        F.count("*").alias("cnt"))
    return (counts.withColumn("below", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
            .withColumn("n", F.sum("cnt").over(Window.partitionBy())))


def _bucket_of(col: Column, edges: list, first: int = 0) -> Column:
    """How many of the sorted edges are below a value, by bisection."""
    if not edges:
        return F.lit(first)
    middle = len(edges) // 2
    return F.when(col <= F.lit(edges[middle]), _bucket_of(col, edges[:middle], first)).otherwise(
        _bucket_of(col, edges[middle + 1:], first + middle + 1))


def positions(df: DataFrame, value: str, tiebreak: str, buckets: int | None = None) -> DataFrame:
    """Add ``position`` (1-based order by value, then tie-break), ``below`` and ``n``.

    ``below`` counts rows with a strictly lower value; ``n`` is all rows.
    Rows equal in both columns get distinct, interchangeable positions.
    """
    buckets = buckets or _buckets(df)
    edges = df.agg(F.percentile_approx(tiebreak, [k / buckets for k in range(1, buckets + 1)], 100 * buckets)).first()[0]
    if edges is None:
        return (df.withColumn("position", F.lit(None).cast("long"))
                .withColumn("below", F.lit(None).cast("long"))
                .withColumn("n", F.lit(None).cast("long")))
    keyed = df.withColumn("_null", F.col(value).isNull()).withColumn(
        "_bucket", _bucket_of(F.col(tiebreak), sorted(set(edges[:-1]))))
    cells = keyed.groupBy("_null", value, "_bucket").agg(F.count("*").alias("_cnt"))
    ordered = Window.orderBy("_null", value, "_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    same_value = Window.partitionBy("_null", value).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    cells = (
        cells.withColumn("_before", F.coalesce(F.sum("_cnt").over(ordered), F.lit(0)))
        .withColumn("_within", F.coalesce(F.sum("_cnt").over(same_value), F.lit(0)))
        .withColumn("n", F.sum("_cnt").over(Window.partitionBy()))
        .withColumn("below", F.col("_before") - F.col("_within"))
        .select(F.col("_null").alias("_cnull"), F.col(value).alias("_cvalue"),
                F.col("_bucket").alias("_cbucket"), "_before", "below", "n")
    )
    cells = bounded_broadcast(cells)
    joined = keyed.join(
        cells,
        (F.col("_null") == F.col("_cnull")) & F.col(value).eqNullSafe(F.col("_cvalue"))
        & (F.col("_bucket") == F.col("_cbucket")),
    )
    in_cell = Window.partitionBy("_null", value, "_bucket").orderBy(F.col(tiebreak).asc())
    return (
        joined.withColumn("position", F.col("_before") + F.row_number().over(in_cell))
        .drop("_null", "_bucket", "_cnull", "_cvalue", "_cbucket", "_before")
    )


def ntile_of(position: Column, n: Column, k: int) -> Column:
    """Bucket 1..k of a 1-based position, as SQL's NTILE(k) assigns them.

    With q, m = n div k, n mod k, the first m buckets hold q + 1 rows and the
    rest q; fewer than k rows give buckets 1..n.
    """
    q = int_div(n, F.lit(k))
    m = n - q * k
    big = m * (q + 1)
    first = int_div(position - 1, q + 1) + 1
    rest = m + int_div(position - 1 - big, F.when(q != 0, q)) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def percent_rank_of(below: Column, n: Column, places: int, precision: int) -> Column:
    """100 * below / (n - 1), exact and rounded; 0 when there is one row."""
    return F.when(n == 1, F.lit(0).cast(f"decimal({precision},{places})")).otherwise(
        rounded_ratio(below * 100, n - 1, places, precision))
