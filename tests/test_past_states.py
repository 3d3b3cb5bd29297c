"""Snapshots and compacted tables on change feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import changes as change_ops
from marquee.plans import change_feed, past_states
from marquee.streaming import upsert_log


def at(day, hour=0):
    return dt.datetime(2017, 1, 1) + dt.timedelta(days=day, hours=hour)


def made_up_feed(rng, films=6, events=60):
    rows = []
    for k in range(events):
        changed = at(rng.randrange(80), rng.randrange(3))
        row = {"change_id": k, "movie_id": rng.randrange(films), "change_type": "update", "changed_at": changed,
               "received_at": changed + dt.timedelta(days=rng.choice((0, 0, 1, 9)))}
        row[rng.choice(("budget", "revenue", "vote_count"))] = rng.randrange(100)
        rows.append(row)
    rows.append({"change_id": events, "movie_id": 0, "change_type": "delete", "changed_at": at(40), "received_at": at(41)})
    return rows + rng.sample(rows, 8)  # some arrive twice


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_compacting_anywhere_gives_the_same_rows(spark, changes_of, tmp_path):
    feed = changes_of(made_up_feed(random.Random(1)))
    want = as_set(past_states.current_states(spark, feed, str(tmp_path / "none")))
    for name, days in (("once", [30]), ("often", [1, 20, 21, 95]), ("late", [200])):
        log = str(tmp_path / name)
        for day in days:
            until = int(at(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
            past_states.compact(spark, feed, log, until)
            assert as_set(past_states.current_states(spark, feed, log)) == want
        again = feed.where(F.col("change_id") % 2 == 0).withColumn("received_at", F.lit(at(300)))
        assert as_set(past_states.current_states(spark, feed.unionByName(again), log)) == want


def test_snapshots_by_month_of_arrival(spark, movies_of, changes_of, table_folder):
    folder = table_folder(
        movies=movies_of([{"movie_id": 1, "budget": 5, "revenue": 7}, {"movie_id": 1, "budget": 5, "revenue": 7}, {"movie_id": 2}]),
        movie_changes=changes_of([
            # happened in January, arrived in February
            {"change_id": 1, "movie_id": 1, "change_type": "update", "changed_at": at(30), "received_at": at(32), "budget": 10},
            {"change_id": 2, "movie_id": 1, "change_type": "update", "changed_at": at(3), "received_at": at(3), "budget": 9},
            {"change_id": 3, "movie_id": 2, "change_type": "delete", "changed_at": at(70), "received_at": at(70)},
            {"change_id": 4, "movie_id": 3, "change_type": "update", "changed_at": at(70), "received_at": at(70), "budget": 1}]))
    got = past_states.monthly_catalog_snapshots(spark, folder).select("as_of", "movie_id", "budget", "revenue")
    months = [dt.datetime(2017, m, 1) for m in (2, 3, 4)]
    assert as_set(got) == {(months[0], 1, 9, 7), (months[0], 2, None, None), (months[1], 1, 10, 7), (months[1], 2, None, None),
                           (months[2], 1, 10, 7)}


def test_last_snapshot_is_the_merged_catalogue(spark, small_dir):
    snapshots = past_states.monthly_catalog_snapshots(spark, small_dir)
    last = snapshots.where(F.col("as_of") == snapshots.agg(F.max("as_of")).first()[0]).drop("as_of")
    assert as_set(last) == as_set(change_feed.apply_movie_changes(spark, small_dir).select(last.columns))


def test_batch_merge_takes_the_latest_value_of_each_field(movies_of, changes_of):
    movies = movies_of([{"movie_id": 1, "budget": 1, "revenue": 1, "status": "Rumored"}, {"movie_id": 2}])
    late = {"change_id": 9, "movie_id": 1, "change_type": "update", "changed_at": at(1), "received_at": at(9), "budget": 3}
    changes = changes_of([
        {"change_id": 5, "movie_id": 1, "change_type": "update", "changed_at": at(2), "received_at": at(2), "budget": 4, "revenue": -1},
        {"change_id": 6, "movie_id": 1, "change_type": "update", "changed_at": at(2), "received_at": at(2), "budget": 5},
        {"change_id": 7, "movie_id": 1, "change_type": "update", "changed_at": at(2), "received_at": at(2), "budget": 6},
        late, late, {"change_id": 8, "movie_id": 2, "change_type": "delete", "changed_at": at(0), "received_at": at(0)}])
    merged, quarantine = change_ops.merge_changes(movies, changes)
    assert [(r.movie_id, r.budget, r.revenue, r.status) for r in merged.collect()] == [(1, 6, 1, "Rumored")]
    assert as_set(quarantine) == {(5, 1, "negative_value")}


@pytest.mark.parametrize("stops", [(), (0,), (1, 3), (0, 1, 2, 3)])
def test_upsert_log_reads_the_same_after_compaction(spark, tmp_path, stops):
    table = str(tmp_path / "table")
    assert upsert_log.compact(spark, table, ["k"]) is None
    want = {}
    for batch in range(4):
        rows = [(k, batch * 10 + k) for k in range(batch, batch + 3)]
        want |= dict(rows)
        upsert_log.write_batch(spark.createDataFrame(rows, "k int, v int"), table, batch)
        if batch in stops:
            assert upsert_log.compact(spark, table, ["k"]) == batch
        assert dict(as_set(upsert_log.read_current(spark, table, ["k"]))) == want
