"""The next event of the same key, without one window partition per key.

``lead()`` over ``partitionBy(key)`` sorts all of a key's events in one
task; a film that receives a third of all changes would then dominate the
job.  Here each key's timeline is cut into time buckets: ``lead()`` runs
inside (key, bucket), and the last event of a bucket takes the first event
time of the next non-empty bucket, found on the small per-bucket aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_time(df: DataFrame, key: str, ts: str, out: str,
                   bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``out`` = the smallest ``ts`` of the same key greater than this row's ``ts``.

    ``ts`` must be unique within a key.  Null for each key's last row.
    """
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    keyed = df.withColumn("_bucket", bucket)
    firsts = keyed.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"))
    following = Window.partitionBy(key).orderBy("_bucket")
    firsts = firsts.withColumn("_next_bucket_first", F.lead("_first").over(following)).drop("_first")
    inner = Window.partitionBy(key, "_bucket").orderBy(ts)
    return (
        keyed.withColumn(out, F.lead(ts).over(inner))
        .join(firsts, [key, "_bucket"])
        .withColumn(out, F.coalesce(F.col(out), F.col("_next_bucket_first")))
        .drop("_bucket", "_next_bucket_first")
    )
