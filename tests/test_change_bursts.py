"""Bursts of a change feed made up for the test, however it is cut into batches."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

from marquee.sources.tables import complete_versions
from marquee.streaming import change_bursts
from marquee.streaming.change_streams import read_change_stream, run_to_end

START = dt.datetime(2017, 1, 1)


def made_up_feed():
    """(change id, film, minute it happened, minutes until it arrived)"""
    rng = random.Random(4)
    day = 24 * 60
    events = [(1, 1, 0, 0), (2, 1, 29, 0), (3, 1, 59, 0), (4, 2, 0, 0), (5, 2, 50, 0), (6, 2, 25, 13 * day), (7, 2, 0, 14 * day),
              (8, 2, 1, 14 * day + 1)]
    events += [(100 + k, rng.randrange(3, 6), rng.randrange(60 * day // 20) * 20, rng.choice((0, 0, 0, 3, 9 * day))) for k in range(300)]
    return sorted(events + events[::7], key=lambda e: e[2] + e[3])


def direct(events):
    bursts = []
    for film in {e[1] for e in events}:
        minutes = sorted(e[2] for e in set(events) if e[1] == film and e[3] <= 14 * 24 * 60)
        first = 0
        for k in range(1, len(minutes) + 1):
            if k == len(minutes) or minutes[k] - minutes[k - 1] >= 30:
                bursts.append((film, START + dt.timedelta(minutes=minutes[first]), START + dt.timedelta(minutes=minutes[k - 1]), k - first))
                first = k
    return sorted(bursts)


@pytest.mark.parametrize("files,runs", [(1, 1), (5, 2)])
def test_bursts_do_not_depend_on_batches(spark, changes_of, tmp_path, files, runs):
    events = made_up_feed()
    feed, table = tmp_path / "feed", str(tmp_path / "table")
    for run in range(runs):  # the stream stops and starts again between runs
        for k in range(run * files, (run + 1) * files):
            some = events[len(events) * k // (files * runs):len(events) * (k + 1) // (files * runs)]
            rows = [{"change_id": i, "movie_id": film, "change_type": "update", "budget": 1, "changed_at": START + dt.timedelta(minutes=m),
                     "received_at": START + dt.timedelta(minutes=m + late)} for i, film, m, late in some]
            changes_of(rows).coalesce(1).write.mode("append").parquet(str(feed))
        stream = read_change_stream(spark, str(feed), files_per_batch=1)
        run_to_end(change_bursts.start_change_bursts(stream, table, str(tmp_path / "checkpoint")))
    assert sorted(map(tuple, change_bursts.change_bursts(spark, table).collect())) == direct(events)
    assert {r.change_id for r in spark.read.parquet(f"{table}/too_late").collect()} == {8}
    if files > 1:
        last = complete_versions(spark, f"{table}/open", "batch")[-1]
        still_open = spark.read.parquet(f"{table}/open/batch={last}")
        assert 0 < still_open.count() < len(direct(events)) / 2
        assert Path(table, "closed").exists()
