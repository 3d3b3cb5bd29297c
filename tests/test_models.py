"""Learned models: output shape and held-out quality."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pytest

from pyspark.sql import Observation
from pyspark.sql import functions as F

from marquee.plans import models


def _films(folder):
    return duckdb.connect().execute(
        f"SELECT DISTINCT ON (movie_id) movie_id, budget, revenue, release_date, genres_raw, overview "
        f"FROM read_parquet('{folder}/movies.parquet')").fetchall()


def test_revenue_regression_quality(spark, mid_dir):
    films = {f[0]: f for f in _films(mid_dir)}
    rows = models.revenue_regression(spark, mid_dir).collect()
    want = {m for m, b, r, d, _, _ in films.values() if b and b > 0 and r and r > 0 and d and m % 5 == 0}
    assert {r.movie_id for r in rows} == want
    ys = [math.log(films[r.movie_id][2]) for r in rows]
    ps = [math.log(r.predicted_revenue) for r in rows]
    mean = sum(ys) / len(ys)
    r2 = 1 - sum((y - p) ** 2 for y, p in zip(ys, ps)) / sum((y - mean) ** 2 for y in ys)
    assert r2 >= 0.4


def test_classifier_scores_held_out_films(spark, small_dir):
    rows = models.great_film_classifier(spark, small_dir).collect()
    assert rows and all(r.movie_id % 5 == 0 and 0.0 <= r.score <= 1.0 for r in rows)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_classifier_ranks_great_films_higher(spark, mid_dir, size):
    """Area under the ROC curve on held-out films, for few and for many positives."""
    folder = str(Path(mid_dir).parent / size)
    great = dict(duckdb.connect().execute(
        f"SELECT movie_id, ntile(10) OVER (ORDER BY vote_average NULLS LAST, movie_id) = 10 FROM (SELECT DISTINCT ON (movie_id) * "
        f"FROM read_parquet('{folder}/movies.parquet')) WHERE vote_count > 200 AND budget > 0 AND runtime > 0").fetchall())
    scores = {True: [], False: []}
    for r in models.great_film_classifier(spark, folder).collect():
        scores[great[r.movie_id]].append(r.score)
    above = sum((a > b) + (a == b) / 2 for a in scores[True] for b in scores[False])
    assert above / (len(scores[True]) * len(scores[False])) >= 0.55


def test_genre_tagging_quality(spark, mid_dir):
    truth = {(m, e["name"]) for m, _, _, _, g, o in _films(mid_dir)
             if m % 5 == 0 and o and o.strip() and g for e in json.loads(g)}
    pred = {(r.movie_id, r.genre_name) for r in models.genre_from_overview(spark, mid_dir).collect()}
    assert all(m % 5 == 0 for m, _ in pred)
    tp = len(pred & truth)
    assert 2 * tp / (len(pred) + len(truth)) >= 0.6


def test_genre_tagging_on_few_films(spark, movies_of, table_folder):
    """Each film tells of one of two subjects, and the result is stored rather than predicted anew when read."""
    subjects = [("spaceship laser planet", [{"id": 1, "name": "Science Fiction"}]), ("wedding kiss romance", [{"id": 2, "name": "Romance"}])]
    folder = table_folder(movies=movies_of([{"movie_id": i, "overview": subjects[i % 2][0], "genres_raw": json.dumps(subjects[i % 2][1])}
                                            for i in range(1, 41)]))
    found = models.genre_from_overview(spark, folder)
    assert sorted(map(tuple, found.collect())) == [(i, subjects[i % 2][1][0]["name"]) for i in range(5, 41, 5)]
    assert found.inputFiles() and not any("movies.parquet" in path for path in found.inputFiles())


def test_genre_tagging_after_an_observed_query(spark, movies_of, table_folder):
    """A session that has observed a query cannot be sent to tasks, so no genre model may hold it."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    subjects = [("spaceship laser planet", "Science Fiction"), ("wedding kiss romance", "Romance")]
    folder = table_folder(movies=movies_of([{"movie_id": i, "overview": subjects[i % 2][0],
                                             "genres_raw": json.dumps([{"id": i % 2, "name": subjects[i % 2][1]}])}
                                            for i in range(1, 41)]))
    found = models.genre_from_overview(spark, folder).collect()
    assert sorted(map(tuple, found)) == [(i, subjects[i % 2][1]) for i in range(5, 41, 5)]


def test_segments_cover_every_film(spark, small_dir):
    rows = models.movie_segments_kmeans(spark, small_dir).collect()
    assert len({r.movie_id for r in rows}) == len(rows) == len(_films(small_dir))
