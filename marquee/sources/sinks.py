"""Appending to keyed Parquet tables so that existing keys win.

``insert_new_keys`` is the batch form of ``INSERT ... ON CONFLICT DO
NOTHING``: incoming rows are reduced to one per key, rows whose key already
exists in the target are dropped with an anti-join, and the rest are
appended.  Running the same insert twice adds nothing the second time.  It
assumes a single writer per target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_optional


def insert_new_keys(spark: SparkSession, rows: DataFrame, folder: str, name: str,
                    keys: list[str]) -> int:
    """Append the rows of ``rows`` whose key is not yet in table ``name``; return how many."""
    for k in keys:
        rows = rows.withColumn(
            k, F.when(F.col(k).isNull(), F.raise_error(F.lit(f"null key {k} in insert into {name}")))
            .otherwise(F.col(k)))
    incoming = rows.dropDuplicates(keys)
    existing = read_optional(spark, folder, name)
    if existing is not None:
        incoming = incoming.join(existing.select(*keys), keys, "left_anti")
    # Counted while it is written, so the input is computed once.  The target's file
    # list is fixed when it is read above, so retried tasks see the same existing keys.
    written = Observation()
    incoming.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
        f"{folder.rstrip('/')}/{name}.parquet")
    return written.get["rows"]
