"""Joins against small dimension tables.

A dimension side (the genre lookup, per-genre statistics, per-rating counts)
is broadcast only after checking that it really is small: at most
``max_rows`` rows are fetched, and if the table is larger the join falls
back to an ordinary shuffle join that Spark plans by itself.

A long list of ids that picks few rows of a large table goes out as a bitmap
of their hashes, so that the other rows need not be shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000
BITS_PER_ID = 32


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``dim`` as a broadcastable local table if it has at most ``max_rows`` rows.

    The rows are fetched once (``limit(max_rows + 1)`` bounds the transfer),
    so the join below does not recompute ``dim``.  Larger tables are returned
    unchanged and joined by shuffle.
    """
    rows = dim.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return dim
    spark = dim.sparkSession
    return F.broadcast(spark.createDataFrame(rows, dim.schema))


def lookup_join(df: DataFrame, dim: DataFrame, on, how: str = "inner",
                max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Join ``df`` to a dimension table, broadcasting it when it is small."""
    return df.join(bounded_broadcast(dim, max_rows), on, how)


def join_few(df: DataFrame, few: DataFrame, on: str) -> DataFrame:
    """Inner join of a large table to ``few`` of its keys, for which only rows that may match are shuffled.

    The keys' hashes set bits in a bitmap of BITS_PER_ID bits for each key, four bytes a key, which every
    task gets.  About 3 % of the other rows pass it, and the join itself drops them.
    """
    slots = max(1, few.count()) * BITS_PER_ID
    slot = F.pmod(F.xxhash64(on), F.lit(slots))
    bitmaps = few.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    position = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    near = (df.withColumn("_slot", slot).withColumn("_part", F.bitmap_bucket_number("_slot"))
            .join(F.broadcast(bitmaps), "_part").where(is_set).select(*df.columns))
    return near.join(few, on)
