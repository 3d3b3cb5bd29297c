"""Bursts of changes to a film, found while the change feed streams in.

A burst is a longest run of one film's changes, by the time they happened, with
less than half an hour from each to the next.  A change can arrive late and
extend a burst or join two, but not later than a fixed delay.  Each micro-batch
therefore merges its changes with the bursts that are still open, writes those
that no later arrival can reach any more as final, and hands the others on.  A
batch that is repeated after a failure starts from the same open bursts and
rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import changes as change_ops
from marquee.sources.tables import complete_versions
from marquee.streaming.change_streams import read_change_stream, run_to_end

BURST_COLUMNS = ["movie_id", "burst_start", "burst_end", "events"]


def merge_bursts(bursts: DataFrame, quiet_seconds: int) -> DataFrame:
    """Join bursts of a film that lie less than ``quiet_seconds`` apart; a single event is a burst, too."""
    film = Window.partitionBy("movie_id")
    in_order = film.orderBy("burst_start", "burst_end")
    so_far = F.max("burst_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("burst_start") - F.unix_micros(so_far) >= quiet_seconds * 1_000_000
    return (bursts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
            .withColumn("number", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("movie_id", "number").agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
                                               F.sum("events").alias("events")).select(BURST_COLUMNS))


def start_change_bursts(changes: DataFrame, table_dir: str, checkpoint: str, quiet_minutes: int = 30,
                        latest_days: int = 14, available_now: bool = True) -> StreamingQuery:
    """Keep the bursts of a change feed below ``table_dir``.

    The feed must be read in order of arrival, as a folder is whose files are
    written one after another: an open burst is closed by what arrived last.

    Changes that arrive more than ``latest_days`` after they happened go to
    ``too_late`` and count nowhere else.  ``seen`` holds the ids of counted changes;
    only those recent enough to be delivered again are read.
    """
    spark, root = changes.sparkSession, table_dir.rstrip("/")
    delay, quiet = latest_days * 86_400, quiet_minutes * 60

    def earlier(name: str, batch_id: int) -> list[str]:
        return [f"{root}/{name}/batch={b}" for b in complete_versions(spark, f"{root}/{name}", "batch") if b < batch_id]

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = change_ops.distinct_events(change_ops.split_events(batch)[0]).select(
            "change_id", "movie_id", "changed_at", "received_at",
            (F.unix_micros("received_at") - F.unix_micros("changed_at") > delay * 1_000_000).alias("too_late"))
        events.where("too_late").drop("too_late").write.mode("overwrite").parquet(f"{root}/too_late/batch={batch_id}")
        fresh = events.where("not too_late")
        first, arrived = batch.select(F.min("changed_at"), F.max("received_at")).first()
        if seen := earlier("seen", batch_id):
            fresh = fresh.join(spark.read.parquet(*seen).where(F.col("changed_at") >= F.lit(first)), "change_id", "left_anti")
        fresh.select("change_id", "movie_id", "changed_at").write.mode("overwrite").parquet(f"{root}/seen/batch={batch_id}")
        fresh = spark.read.parquet(f"{root}/seen/batch={batch_id}")

        bursts = fresh.select("movie_id", F.col("changed_at").alias("burst_start"), F.col("changed_at").alias("burst_end"),
                              F.lit(1).cast("long").alias("events"))
        if still_open := earlier("open", batch_id):
            bursts = bursts.unionByName(spark.read.parquet(still_open[-1]).select(BURST_COLUMNS))
        # whatever arrives from now on happened at most ``delay`` before the last arrival
        final = F.coalesce(F.col("burst_end") <= F.lit(arrived) - F.make_dt_interval(secs=F.lit(delay + quiet)), F.lit(False))
        merged = merge_bursts(bursts, quiet).withColumn("final", final)
        merged.where("final").drop("final").write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
        merged.where("not final").drop("final").write.mode("overwrite").parquet(f"{root}/open/batch={batch_id}")

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def change_bursts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All bursts so far: those that are final, and those still open after the last batch."""
    batches = complete_versions(spark, f"{table_dir}/open", "batch")
    if not batches:
        return None
    closed = [f"{table_dir}/closed/batch={b}" for b in batches]
    return spark.read.parquet(*closed, f"{table_dir}/open/batch={batches[-1]}").select(BURST_COLUMNS)


def change_bursts_stream(spark: SparkSession, feed_dir: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume the whole feed and return its bursts."""
    stream = read_change_stream(spark, feed_dir, files_per_batch)
    run_to_end(start_change_bursts(stream, f"{out}/bursts", f"{out}/checkpoints/bursts"))
    return change_bursts(spark, f"{out}/bursts")
