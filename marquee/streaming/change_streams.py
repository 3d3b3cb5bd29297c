"""Streaming jobs over the change feed.

The feed is read as a stream of Parquet files in arrival order.  Each job is
a streaming aggregation whose per-key state is merged order-independently
(latest by changed_at then change_id, or a count of distinct ids), so the
result does not depend on batch boundaries, arrival order or redelivery.
Results are written per micro-batch through :mod:`marquee.streaming.upsert_log`
and the stream's checkpoint folder records progress across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import changes as change_ops
from marquee.schemas import CHANGE_FIELDS
from marquee.streaming import upsert_log

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.DecimalType(6, 1)),
    T.StructField("release_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("vote_average", T.DecimalType(3, 1)),
    T.StructField("vote_count", T.IntegerType()),
    T.StructField("popularity", T.DoubleType()),
])


def read_change_stream(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed folder as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _run(query_builder, available_now: bool) -> StreamingQuery:
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    return writer.start()


def start_catalogue_upsert(changes: DataFrame, table_dir: str, checkpoint: str,
                           available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep per-film latest field values and delete flags current; quarantine bad events.

    The state per film is the ``latest_per_film`` aggregate; every batch logs
    the films whose state changed.  Invalid events go to ``quarantine``.
    Returns both queries, that of the films first; the job is only complete
    when both have finished.
    """
    checked = changes.withColumn("_broken", change_ops.broken_rules(changes))
    valid = checked.where(F.size("_broken") == 0).drop("_broken")
    latest = change_ops.latest_per_film(valid)
    root = table_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, f"{root}/latest", batch_id)

    def quarantine_sink(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.size("_broken") > 0).select(
            "change_id", "movie_id", F.explode("_broken").alias("reason")).distinct()
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

    quarantine = _run(checked.writeStream.foreachBatch(quarantine_sink)
                      .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine"), available_now)
    return _run(latest.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", f"{checkpoint.rstrip('/')}/latest"), available_now), quarantine


def current_catalogue(spark: SparkSession, movies: DataFrame, table_dir: str) -> DataFrame:
    """The catalogue (one row per film) with every change logged so far applied."""
    base = change_ops.one_row_per_film(movies)
    latest = upsert_log.read_current(spark, f"{table_dir.rstrip('/')}/latest", ["movie_id"])
    if latest is None:
        return base
    return change_ops.apply_latest(base, latest.select("movie_id", "deleted", *CHANGE_FIELDS))


def start_hourly_counts(changes: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Distinct events per UTC hour of changed_at, change type and film.

    State and log hold one small row per film of an hour, so a busy hour
    spreads over many tasks; :func:`hourly_counts` adds them up.  Redelivered events are dropped by change_id (state keyed by change_id,
    with no lateness cut-off, so late events still count in their own hour).
    """
    events = changes.dropDuplicates(["change_id"])
    counts = (
        events.groupBy(F.window("changed_at", "1 hour").alias("w"), "change_type", "movie_id")
        .agg(F.count("*").alias("events"))
        .select(F.col("w.start").alias("window_start"), "change_type", "movie_id", "events")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, table_dir, batch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint), available_now)


def hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Events and films per hour and change type, from the log of :func:`start_hourly_counts`."""
    films = upsert_log.read_current(spark, table_dir, ["window_start", "change_type", "movie_id"])
    if films is None:
        return None
    return films.groupBy("window_start", "change_type").agg(
        F.sum("events").alias("events"), F.count("movie_id").alias("movies"))


def start_vote_snapshot(changes: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Each film's latest vote count and rating from valid updates that carry votes.

    A late event older than the current one never wins, because the state
    keeps the value with the greatest (changed_at, change_id).
    """
    checked = changes.withColumn("_broken", change_ops.broken_rules(changes))
    votes = checked.where((F.size("_broken") == 0) & (F.col("change_type") == "update")
                          & F.col("vote_count").isNotNull())
    latest = votes.groupBy("movie_id").agg(F.max_by(
        F.struct("vote_count", "vote_average", "changed_at"),
        F.struct("changed_at", "change_id")).alias("v")).select(
        "movie_id", F.col("v.vote_count").alias("vote_count"),
        F.col("v.vote_average").alias("vote_average"), F.col("v.changed_at").alias("changed_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, table_dir, batch_id)

    return _run(latest.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint), available_now)


def run_to_end(*queries: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait until available-now queries have consumed everything; errors of any are raised.

    With a time limit, queries that have not finished by then are stopped and
    the call fails, so unfinished results are never read as final.
    """
    try:
        for query in queries:
            if timeout_seconds is None:
                query.awaitTermination()
            elif not query.awaitTermination(timeout_seconds):
                raise TimeoutError(f"stream {query.id} has not finished after {timeout_seconds} seconds")
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def stream_movie_changes_upsert(spark: SparkSession, movies: DataFrame, feed_dir: str,
                                out: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume the whole feed into ``out``; write and return the current catalogue.

    The catalogue table is ``out``/movies, written once the stream has
    consumed everything available; between runs, :func:`current_catalogue`
    gives the same rows from the log.
    """
    stream = read_change_stream(spark, feed_dir, files_per_batch)
    run_to_end(*start_catalogue_upsert(stream, f"{out}/catalogue", f"{out}/checkpoints"))
    current_catalogue(spark, movies, f"{out}/catalogue").write.mode("overwrite").parquet(f"{out}/movies")
    return spark.read.parquet(f"{out}/movies")


def hourly_change_counts_stream(spark: SparkSession, feed_dir: str, out: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Consume the whole feed and return the hourly counts."""
    stream = read_change_stream(spark, feed_dir, files_per_batch)
    run_to_end(start_hourly_counts(stream, f"{out}/hourly", f"{out}/checkpoints/hourly"))
    return hourly_counts(spark, f"{out}/hourly")


def current_vote_snapshot_stream(spark: SparkSession, feed_dir: str, out: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Consume the whole feed and return the vote snapshot."""
    stream = read_change_stream(spark, feed_dir, files_per_batch)
    run_to_end(start_vote_snapshot(stream, f"{out}/votes", f"{out}/checkpoints/votes"))
    return upsert_log.read_current(spark, f"{out}/votes", ["movie_id"])
