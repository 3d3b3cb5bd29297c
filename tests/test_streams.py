"""Streams finish or fail; results are never read from an unfinished run."""

from __future__ import annotations

from datetime import datetime

import pytest

from marquee.streaming import change_streams


@pytest.fixture
def feed(changes_of, tmp_path):
    at = [datetime(2017, 1, 1, h) for h in (5, 5, 5, 6)]
    rows = [{"change_id": i, "movie_id": m, "change_type": "update", "changed_at": t, "received_at": t, "vote_count": 3}
            for i, (m, t) in enumerate(zip((1, 1, 2, 1), at))]
    changes_of(rows + rows[:2]).write.parquet(str(tmp_path / "feed"))
    return str(tmp_path / "feed")


def test_hourly_counts(spark, feed, tmp_path):
    rows = change_streams.hourly_change_counts_stream(spark, feed, str(tmp_path / "out")).collect()
    assert sorted((r.window_start.hour, r.events, r.movies) for r in rows) == [(5, 3, 2), (6, 1, 1)]


def test_time_limit_fails_instead_of_returning(spark, feed, tmp_path):
    stream = change_streams.read_change_stream(spark, feed)
    query = change_streams.start_hourly_counts(stream, str(tmp_path / "o"), str(tmp_path / "c"), available_now=False)
    with pytest.raises(TimeoutError):
        change_streams.run_to_end(query, timeout_seconds=0.1)
    assert not query.isActive


def test_failing_quarantine_fails_the_job(spark, feed, tmp_path):
    out = tmp_path / "out"
    (out / "catalogue").mkdir(parents=True)
    (out / "catalogue" / "quarantine").write_text("a file where the folder should be")
    movies = spark.createDataFrame([], "movie_id long")
    with pytest.raises(Exception):
        change_streams.stream_movie_changes_upsert(spark, movies, feed, str(out))
