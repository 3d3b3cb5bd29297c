"""Round trips of the CSV loaders and the jobs that write tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from marquee.plans import exploratory, prepare, quality, run_all
from marquee.sources.csv_exports import load_credits_csv, load_movies_csv, write_csv_export
from marquee.sources.tables import read_table
from marquee.schemas import MOVIES_CSV_COLUMNS

TRICKY = 'a "quoted", comma\\ back\nslash and line break'


def test_csv_round_trip_keeps_every_value(spark, movies_of, tmp_path):
    movies = movies_of([
        {"movie_id": 1, "budget": 10, "revenue": 3_000_000_000, "overview": TRICKY, "tagline": "",
         "homepage": None, "runtime": Decimal("90.5"), "vote_average": Decimal("7.1"),
         "vote_count": 5, "release_date": dt.date(2001, 2, 3), "popularity": 1.25,
         "title": "Café  trailing "},
        {"movie_id": 2, "overview": None, "tagline": None, "title": "Two"},
    ]).select(*[n for n, _ in MOVIES_CSV_COLUMNS])
    path = str(tmp_path / "movies.csv")
    write_csv_export(movies, path)
    loaded = load_movies_csv(spark, path)
    assert loaded.columns == [n for n, _ in MOVIES_CSV_COLUMNS]
    assert Counter(map(tuple, loaded.collect())) == Counter(map(tuple, movies.collect()))
    one = loaded.where("movie_id = 1").first()
    assert one.overview == TRICKY and one.tagline == "" and one.homepage is None


def test_exports_are_cut_into_files_that_load_side_by_side(spark, tmp_path):
    path = str(tmp_path / "credits.csv")
    rows = spark.range(0, 25_000, 1, 1).selectExpr("id as movie_id", "'a\\nb' as title", "'[]' as cast_raw", "'[]' as crew_raw")
    write_csv_export(rows, path)
    loaded = load_credits_csv(spark, path)
    assert len(loaded.inputFiles()) == 3
    assert loaded.distinct().count() == 25_000 and loaded.select("title").distinct().first().title == "a\nb"


def test_unquoted_empty_is_null_and_quoted_empty_is_blank(spark, tmp_path):
    path = tmp_path / "credits.csv"
    path.write_text('movie_id,title,cast_raw,crew_raw\n1,,"[]","[]"\n2,"","[{""name"": ""Zoë""}]",[]\n',
                    encoding="utf-8")
    rows = {r.movie_id: r for r in load_credits_csv(spark, str(path)).collect()}
    assert rows[1].title is None and rows[2].title == ""
    assert rows[2].cast_raw == '[{"name": "Zoë"}]'


def test_malformed_record_fails_the_load(spark, tmp_path):
    path = tmp_path / "credits.csv"
    path.write_text('movie_id,title,cast_raw,crew_raw\nnot-a-number,x,[],[]\n', encoding="utf-8")
    with pytest.raises(Exception):
        prepare.load_credits_csv(spark, str(path), str(tmp_path / "out"))


def test_run_all_writes_every_report(spark, small_dir, tmp_path):
    manifest = {r.report: r for r in run_all.run_all_reports(spark, small_dir, str(tmp_path)).collect()}
    assert set(manifest) == set(run_all.REPORTS) and len(manifest) == 22
    written = read_table(spark, f"{tmp_path}/reports", "genre_ratings").collect()
    assert Counter(map(tuple, written)) == Counter(map(tuple, exploratory.genre_ratings(spark, small_dir).collect()))


def test_prepared_folder_serves_reports(spark, small_dir, tmp_path):
    out = str(tmp_path / "catalog")
    prepare.setup_and_clean_catalog(spark, small_dir, out)
    for report in (exploratory.genre_popularity, exploratory.top_profit):
        assert Counter(map(tuple, report(spark, out).collect())) == \
            Counter(map(tuple, report(spark, small_dir).collect()))
    audits = {name: read_table(spark, f"{out}/audits", name).count()
              for name in ("table_row_counts", "null_zero_audit", "list_genres", "derived_coverage")}
    assert audits["table_row_counts"] == 2 and audits["null_zero_audit"] == 1


def test_dedupe_shuffles_long_texts_of_repeated_ids_only(spark, credits_of, table_folder):
    folder = table_folder(credits=credits_of([{"movie_id": i} for i in (1, 2, 3, 3)]))
    manifest, kept, _ = prepare._dedupe_one(read_table(spark, folder, "credits"), "credits")
    assert sorted(r.movie_id for r in kept.collect()) == [1, 2, 3]
    assert "cast_raw" not in manifest._jdf.queryExecution().executedPlan().toString()


def test_dedupe_writes_kept_rows_and_quarantine(spark, movies_of, credits_of, table_folder, tmp_path):
    movies = movies_of([{"movie_id": 1, "title": "a"}, {"movie_id": 1, "title": "a"},
                        {"movie_id": 2, "title": "b"}, {"movie_id": 2, "title": "B"}])
    folder = table_folder(movies=movies, credits=credits_of([{"movie_id": 1}]))
    out = str(tmp_path / "dedupe")
    manifest = {(r.table_name, r.movie_id): (r.input_rows, r.distinct_rows, r.outcome)
                for r in prepare.deduplicate_raw_exports(spark, folder, out).collect()}
    assert manifest[("movies", 1)] == (2, 1, "kept")
    assert manifest[("movies", 2)] == (2, 2, "quarantined")
    assert [r.movie_id for r in read_table(spark, out, "movies").collect()] == [1]
    assert read_table(spark, out, "quarantine").where("table_name = 'movies'").count() == 2
    again = prepare.deduplicate_raw_exports(spark, folder, out)
    assert again.count() == len(manifest)


def test_preview_rows_come_from_the_table(spark, small_dir):
    cols = ["movie_id", "title", "budget", "revenue", "vote_average", "release_date"]
    preview = [tuple(r) for r in quality.preview_movies(spark, small_dir).collect()]
    table = {tuple(r) for r in read_table(spark, small_dir, "movies").select(*cols).collect()}
    assert len(preview) == 5 and all(r in table for r in preview)
