"""Batch jobs over the catalogue change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import utc_date
from marquee.functions.decimals import mean_of, sum_of
from marquee.operators import changes as change_ops
from marquee.operators.cleaning import prepare_movies
from marquee.operators.genres import build_genres, build_movie_genres
from marquee.operators.joins import bounded_broadcast
from marquee.operators.sequences import with_next_time
from marquee.plans.prepare import genre_facts
from marquee.sources.scratch import new_run_folder
from marquee.sources.tables import read_table, write_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_changes")


def validate_movie_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine of impossible change events: one row per change_id and broken rule.

    Valid events (one per change_id) are written to ``out``/valid_changes and
    the quarantine to ``out``/change_quarantine.
    """
    valid, quarantine = change_ops.split_events(_feed(spark, folder))
    out = out or new_run_folder(spark, "validate-changes")
    write_table(change_ops.distinct_events(valid), out, "valid_changes")
    write_table(quarantine, out, "change_quarantine")
    return read_table(spark, out, "change_quarantine")


def merged_catalogue(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return change_ops.merge_changes(read_table(spark, folder, "movies"), _feed(spark, folder))


def apply_movie_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One current row per film after merging the change feed; deleted films dropped.

    Writes the quarantine and the merged catalogue (``movies``) to ``out``;
    a rerun overwrites them with the same rows.
    """
    out = out or new_run_folder(spark, "apply-changes")
    merged, quarantine = merged_catalogue(spark, folder)
    write_table(quarantine, out, "change_quarantine")
    write_table(merged, out, "movies")
    return read_table(spark, out, "movies")


def refresh_prepared_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepared catalogue (clean text, roi, profit) and genre bridge after the merge."""
    out = out or new_run_folder(spark, "refresh")
    merged, quarantine = merged_catalogue(spark, folder)
    write_table(quarantine, out, "change_quarantine")
    write_table(prepare_movies(merged), out, "movies")
    prepared = read_table(spark, out, "movies")
    write_table(build_movie_genres(prepared), out, "movie_genres")
    return prepared


def _genre_figures(facts: DataFrame, when: str) -> DataFrame:
    earned = F.when(F.col("revenue") > 0, F.col("revenue")).otherwise(0)
    return facts.groupBy("genre_id").agg(
        F.count("*").alias(f"films_{when}"), sum_of(earned, 1, 24, divisor=1_000_000).alias(f"revenue_millions_{when}"),
        mean_of("roi", 2, 16, scale=4).alias(f"avg_roi_{when}"))


def refresh_genre_dashboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each genre's films, revenue and mean return before and after merging the change feed.

    Writes the merged films and their film-by-genre facts to ``out``, and reads the
    later figures from those facts.  A rerun overwrites them with the same rows.
    """
    out = out or new_run_folder(spark, "genre-dashboard")
    movies = read_table(spark, folder, "movies")
    genres = bounded_broadcast(build_genres(movies))
    merged, quarantine = merged_catalogue(spark, folder)
    write_table(quarantine, out, "change_quarantine")
    write_table(prepare_movies(merged), out, "movies")
    write_table(genre_facts(read_table(spark, out, "movies"), genres), out, "movie_genre_facts")
    before = _genre_figures(genre_facts(prepare_movies(change_ops.one_row_per_film(movies)), genres), "before")
    after = _genre_figures(read_table(spark, out, "movie_genre_facts"), "after")
    return before.join(genres, "genre_id").join(after, "genre_id", "left").select(
        "genre_id", "genre_name", "films_before", F.coalesce("films_after", F.lit(0)).cast("long").alias("films_after"),
        "revenue_millions_before", F.coalesce("revenue_millions_after", F.lit(0).cast("decimal(24,1)")).alias("revenue_millions_after"),
        "avg_roi_before", "avg_roi_after")


def movie_change_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validity intervals of each film's vote figures from valid updates.

    Among updates with the same changed_at only the greatest change_id is
    kept; an interval ends where the film's next kept update begins.
    """
    valid, _ = change_ops.split_events(_feed(spark, folder))
    votes = valid.where((F.col("change_type") == "update") & F.col("vote_count").isNotNull())
    kept = votes.groupBy("movie_id", "changed_at").agg(
        F.max_by(F.struct("change_id", "vote_count", "vote_average"), F.col("change_id")).alias("e"))
    history = with_next_time(kept, "movie_id", "changed_at", "valid_to").select(
        "movie_id", F.col("changed_at").alias("valid_from"), "valid_to",
        F.col("e.vote_count").alias("vote_count"), F.col("e.vote_average").alias("vote_average"),
        F.col("e.change_id").alias("change_id"))
    out = out or new_run_folder(spark, "vote-history")
    write_table(history, out, "vote_history")
    return read_table(spark, out, "vote_history")


def late_change_report(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    """Change events that arrived more than ``threshold_seconds`` after they happened."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000))
    late = _feed(spark, folder).select(
        "change_id", "movie_id", "changed_at", "received_at",
        delay.cast("bigint").alias("delay_seconds")).where(F.col("delay_seconds") > threshold_seconds)
    # Only the late subset is de-duplicated (redelivered copies are identical).
    return change_ops.distinct_events(late)


def trending_movies_daily(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most changed films of each UTC day (valid events, ties by movie_id)."""
    valid, _ = change_ops.split_events(_feed(spark, folder))
    per_day = valid.groupBy(utc_date("changed_at").alias("day"), "movie_id").agg(
        F.count_distinct("change_id").alias("events"))
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("movie_id").asc())
    return (
        per_day.withColumn("day_rank", F.row_number().over(w))
        .where(F.col("day_rank") <= n)
    )
