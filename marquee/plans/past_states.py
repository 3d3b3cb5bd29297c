"""What the catalogue looked like before: snapshots by month, and a change log that is compacted on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import utc_date, utc_midnight
from marquee.operators import changes as change_ops
from marquee.schemas import CHANGE_FIELDS
from marquee.sources.scratch import StagedTables, new_run_folder
from marquee.sources.tables import complete_versions, read_table, write_table

SNAPSHOT_FIELDS = ["budget", "revenue", "release_date", "status", "vote_average", "vote_count"]


def monthly_catalog_snapshots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalogue as it was known at the end of each month in which changes arrived.

    A change counts from the first snapshot after its arrival, however early it
    happened.  The feed is read once: each film's changes shrink to one row per
    month of arrival, and the snapshots are computed film by film from those few
    rows.  The table is partitioned by ``known_on``, the date of the snapshot.
    """
    valid, _ = change_ops.split_events(read_table(spark, folder, "movie_changes"))
    known_on = F.add_months(F.trunc(utc_date("received_at"), "month"), 1)
    monthly = change_ops.latest_per_film(valid.withColumn("known_on", known_on), "known_on")
    months = StagedTables(spark, "snapshots").write(monthly.groupBy("movie_id").agg(
        F.collect_list(F.struct("known_on", "deleted", *SNAPSHOT_FIELDS)).alias("months")), "film_months")
    # one date per calendar month in which changes arrived
    dates = [row[0] for row in months.select(F.explode("months.known_on")).distinct().collect()]

    films = (change_ops.one_row_per_film(read_table(spark, folder, "movies")).select("movie_id", *SNAPSHOT_FIELDS)
             .join(months, "movie_id", "left")
             .withColumn("known_on", F.explode(F.array(*map(F.lit, dates)).cast("array<date>"))))
    known = films.withColumn("months", F.filter(F.coalesce("months", F.array()), lambda m: m["known_on"] <= F.col("known_on")))

    def latest(field: str):
        # the value with the greatest (changed_at, change_id) of all months so far
        return F.coalesce(F.array_max(F.transform("months", lambda m: m[field]))["value"], F.col(field)).alias(field)

    snapshots = known.where(~F.exists("months", lambda m: m["deleted"])).select(
        utc_midnight("known_on").alias("as_of"), "movie_id", *map(latest, SNAPSHOT_FIELDS), "known_on")
    out = out or new_run_folder(spark, "snapshots")
    write_table(snapshots, out, "catalog_snapshots", partition_by=["known_on"])
    return read_table(spark, out, "catalog_snapshots").drop("known_on")


def current_states(spark: SparkSession, changes: DataFrame, log: str) -> DataFrame:
    """Each changed film's latest values: the last compacted table merged with the events received since.

    Every value keeps the time and id of the change that set it, so the order of
    merging does not matter and a redelivered or late event never replaces newer values.
    """
    versions = complete_versions(spark, log, "until")
    if not versions:
        return change_ops.latest_per_film(change_ops.split_events(changes)[0])
    newer = changes.where(F.col("received_at") >= F.timestamp_micros(F.lit(versions[-1])))
    compacted = spark.read.parquet(f"{log}/until={versions[-1]}")
    return change_ops.merge_latest(compacted, change_ops.latest_per_film(change_ops.split_events(newer)[0]))


def compact(spark: SparkSession, changes: DataFrame, log: str, until: int) -> None:
    """Write the states of all films as of ``until`` (microseconds since 1970) as the log's next compacted table.

    It takes the place of all events received before then.
    """
    if until not in complete_versions(spark, log, "until"):
        known = changes.where(F.col("received_at") < F.timestamp_micros(F.lit(until)))
        current_states(spark, known, log).write.mode("overwrite").parquet(f"{log}/until={until}")


def compact_change_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per changed film with its current values, from a log compacted half-way and at its end.

    The second table is made from the first and the later events only.  Deleted
    films stay, without values.
    """
    changes = read_table(spark, folder, "movie_changes")
    log = f"{out or new_run_folder(spark, 'change-log')}/compacted"
    first, last = changes.select(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    if first is not None:
        for until in ((first + last) // 2, last + 1):
            compact(spark, changes, log, until)
    return current_states(spark, changes, log).select(
        "movie_id", "deleted", *[F.when(~F.col("deleted"), F.col(f)["value"]).alias(f) for f in CHANGE_FIELDS],
        "last_changed_at")
