"""Validating and merging the catalogue change feed.

Events may be delivered twice (identical copies share a change_id), arrive
late, or carry impossible values.  Merging is order-independent: for every
field a film takes the value of its latest valid update that sets the field,
"latest" meaning greatest (changed_at, change_id).  That is a ``max_by``
aggregate per film, which Spark combines map-side, so a film receiving a
large share of all changes does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schemas import CHANGE_FIELDS, MOVIE_COLUMNS

REASONS = ["bad_type", "delete_with_values", "empty_update", "negative_value",
           "rating_out_of_range", "received_before_change"]


def _any_value() -> Column:
    out = F.lit(False)
    for f in CHANGE_FIELDS:
        out = out | F.col(f).isNotNull()
    return out


def broken_rules(changes: DataFrame) -> Column:
    """Array of the rules an event breaks (empty for a valid event)."""
    kind = F.col("change_type")
    negative = F.lit(False)
    for f in ("budget", "revenue", "runtime", "vote_count"):
        negative = negative | F.coalesce(F.col(f) < 0, F.lit(False))
    checks = [
        ("bad_type", ~F.coalesce(kind.isin("update", "delete"), F.lit(False))),
        ("delete_with_values", (kind == "delete") & _any_value()),
        ("empty_update", (kind == "update") & ~_any_value()),
        ("negative_value", negative),
        ("rating_out_of_range", (F.col("vote_average") < 0) | (F.col("vote_average") > 10)),
        ("received_before_change", F.col("received_at") < F.col("changed_at")),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda r: r.isNotNull())


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical)."""
    return changes.dropDuplicates(["change_id"])


def split_events(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid events, quarantine rows) of a feed.

    Valid events keep redelivered copies: every merge below is idempotent
    under repeats, so the whole feed is never shuffled just to drop them.
    The quarantine -- a small subset -- is reduced to one row per invalid
    change_id and broken rule.
    """
    checked = changes.withColumn("_broken", broken_rules(changes))
    valid = checked.where(F.size("_broken") == 0).drop("_broken")
    quarantine = checked.where(F.size("_broken") > 0).select(
        "change_id", "movie_id", F.explode("_broken").alias("reason")).distinct()
    return valid, quarantine


def latest_per_film(valid: DataFrame, *by: str) -> DataFrame:
    """Per film: whether any valid delete exists, its last change, and each field's latest set value.

    Also keeps, per field, the (changed_at, change_id) of that value so that
    partial results from several batches can be merged again.  ``by`` names
    further columns to group by.
    """
    aggs = [F.max(F.col("change_type") == "delete").alias("deleted"), F.max("changed_at").alias("last_changed_at")]
    for f in CHANGE_FIELDS:
        order = F.when(F.col(f).isNotNull() & (F.col("change_type") == "update"),
                       F.struct("changed_at", "change_id"))
        aggs.append(F.max_by(F.struct(order.alias("at"), F.col(f).alias("value")), order).alias(f))
    return valid.groupBy("movie_id", *by).agg(*aggs)


def merge_latest(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two ``latest_per_film`` results (e.g. state and a new batch)."""
    both = a.unionByName(b)
    aggs = [F.max("deleted").alias("deleted"), F.max("last_changed_at").alias("last_changed_at")]
    for f in CHANGE_FIELDS:
        aggs.append(F.max_by(F.col(f), F.col(f)["at"]).alias(f))
    return both.groupBy("movie_id").agg(*aggs)


def apply_latest(catalogue: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalogue rows with the latest field values applied and deleted films removed."""
    updates = latest.select(
        "movie_id", F.coalesce(F.col("deleted"), F.lit(False)).alias("_deleted"),
        *[F.col(f)["value"].alias(f"_new_{f}") for f in CHANGE_FIELDS])
    joined = catalogue.join(updates, "movie_id", "left").where(
        ~F.coalesce(F.col("_deleted"), F.lit(False)))
    return joined.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in CHANGE_FIELDS else F.col(c)
        for c in MOVIE_COLUMNS])


def one_row_per_film(movies: DataFrame) -> DataFrame:
    """The catalogue with whole-row copies collapsed (copies share a movie_id)."""
    return movies.select(*MOVIE_COLUMNS).dropDuplicates(["movie_id"])


def merge_changes(movies: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged catalogue, quarantine) for a catalogue and a raw change feed."""
    valid, quarantine = split_events(changes)
    return apply_latest(one_row_per_film(movies), latest_per_film(valid)), quarantine
