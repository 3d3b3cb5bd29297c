"""A keyed table kept current by streaming micro-batches (merge on read).

Each micro-batch writes the rows it changed -- for every key, the key's full
current value -- into its own folder ``batch=<id>``, replacing that folder.
A batch replayed after a failure therefore rewrites the same rows, and the
stream's checkpoint makes a restart resume after the last committed batch.
Readers take, per key, the row of the highest batch.  ``compact`` folds all
batches into one snapshot, after which readers need only that snapshot and the
batches since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException

from marquee.sources.tables import complete_versions


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Record one micro-batch's changed rows; rewriting a batch is harmless."""
    rows.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/log/batch={batch_id}")


def _read_path(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_current(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame | None:
    """The latest row per key over the last snapshot and the batches since (None if empty)."""
    return _latest_rows(spark, table_dir.rstrip("/"), keys)


def _latest_rows(spark: SparkSession, root: str, keys: list[str], through: int | None = None) -> DataFrame | None:
    log = _read_path(spark, f"{root}/log")
    if log is not None and through is not None:
        log = log.where(F.col("batch") <= through)
    snapshots = complete_versions(spark, f"{root}/snapshots", "through")
    if snapshots:
        rows = spark.read.parquet(f"{root}/snapshots/through={snapshots[-1]}").withColumn("batch", F.lit(snapshots[-1]))
        if log is not None:
            rows = rows.unionByName(log.where(F.col("batch") > snapshots[-1]))
    elif log is not None:
        rows = log
    else:
        return None
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def compact(spark: SparkSession, table_dir: str, keys: list[str]) -> int | None:
    """Write the current rows as a snapshot, which readers use from then on; return its last batch.

    The stream may go on meanwhile: batches that it has not finished stay in the
    log.  A snapshot that fails half-way is ignored and written anew by the next
    call.  Nothing is deleted.
    """
    root = table_dir.rstrip("/")
    done = complete_versions(spark, f"{root}/log", "batch")
    if not done:
        return None
    if done[-1] not in complete_versions(spark, f"{root}/snapshots", "through"):
        rows = _latest_rows(spark, root, keys, done[-1])
        rows.write.mode("overwrite").parquet(f"{root}/snapshots/through={done[-1]}")
    return done[-1]
