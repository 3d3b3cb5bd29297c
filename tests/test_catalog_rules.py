"""Hand-computed edge cases of the preparation rules and the reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators.cleaning import derive_roi_profit
from marquee.plans import advanced, business, exploratory, genre_reports, prepare, quality

MONEY = [  # movie_id, budget, revenue, expected roi, expected profit
    (1, 1000000, 10000000, "10.0000", 9000000),
    (2, 10000000, 100000400, "10.0000", 90000400),
    (3, 10000000, 100000500, "10.0001", 90000500),
    (4, 0, 5000000, None, None),
    (5, 50000000, 0, None, None),
    (6, 150000000, 3000000000, "20.0000", 2850000000),
    (7, 1005000, 335000, "0.3333", -670000),
    (8, 999999, 99999900, "100.0000", 98999901),
    (9, None, 1000, None, None),
]


@pytest.fixture
def money_folder(movies_of, credits_of, table_folder):
    movies = movies_of([{"movie_id": i, "budget": b, "revenue": r, "title": f"Film {i}",
                         "vote_average": Decimal("7.0"), "vote_count": 300,
                         "release_date": dt.date(2000, 5, 1), "runtime": Decimal("100.0"),
                         "genres_raw": '[{"id": 1, "name": "Drama"}]'}
                        for i, b, r, _, _ in MONEY])
    return table_folder(movies=movies, credits=credits_of([{"movie_id": 1}]))


def test_roi_and_profit(spark, money_folder):
    got = {r.movie_id: (r.roi, r.profit)
           for r in prepare.derive_roi_profit(spark, money_folder).collect()}
    for i, _, _, roi, profit in MONEY:
        assert got[i] == (Decimal(roi) if roi else None, profit)


def test_audit_and_coverage_agree(spark, money_folder):
    audit = quality.null_zero_audit(spark, money_folder).first()
    cover = quality.derived_coverage(spark, money_folder).first()
    assert (audit.total_movies, audit.zero_budget, audit.zero_revenue, audit.usable_for_roi) == (9, 1, 1, 6)
    assert (cover.total, cover.has_roi, cover.has_profit) == (9, 6, 6)


def test_top_roi_budget_floor_and_rounding(spark, money_folder):
    rows = exploratory.top_roi(spark, money_folder).collect()
    assert 8 not in [r.movie_id for r in rows]
    seven = [r for r in rows if r.movie_id == 7][0]
    assert seven.budget_millions == Decimal("1.01")


def test_hidden_gems_uses_stored_roi(spark, money_folder):
    # 10.0000 fails roi > 10 and 10.0001 passes; the 10M upper bound is inclusive.
    ids = [r.movie_id for r in business.hidden_gems(spark, money_folder).collect()]
    assert ids == [3]


def test_roi_overflow_is_an_error(spark, movies_of):
    movies = movies_of([{"movie_id": 1, "budget": 1, "revenue": 100000000}])
    with pytest.raises(Exception):
        derive_roi_profit(movies).collect()


def test_most_voted_puts_null_counts_first(spark, movies_of, table_folder):
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "vote_count": 10}, {"movie_id": 2, "vote_count": None},
        {"movie_id": 3, "vote_count": 20}]))
    assert [r.movie_id for r in exploratory.most_voted(spark, folder).collect()] == [2, 3, 1]


def test_rank_ties_share_and_leave_gap(spark, movies_of, table_folder):
    genre = '[{"id": 5, "name": "Action"}]'
    folder = table_folder(movies=movies_of([
        {"movie_id": i, "revenue": r, "genres_raw": genre} for i, r in [(1, 30), (2, 30), (3, 10)]]))
    ranks = [r.rank_in_genre for r in advanced.revenue_rank_in_genre(spark, folder).collect()]
    assert ranks == [1, 1, 3]


def test_shares_count_films_once_per_genre(spark, movies_of, table_folder):
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "revenue": 100, "genres_raw": '[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]'},
        {"movie_id": 2, "revenue": 100, "genres_raw": '[{"id": 1, "name": "A"}]'}]))
    got = {r.genre_name: r.revenue_share_pct for r in advanced.genre_revenue_share(spark, folder).collect()}
    assert got == {"A": Decimal("66.67"), "B": Decimal("33.33")}


def test_yoy_growth_on_rounded_millions(spark, movies_of, table_folder):
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "revenue": 40000, "release_date": dt.date(1990, 1, 1)},
        {"movie_id": 2, "revenue": 1040000, "release_date": dt.date(1991, 1, 1)},
        {"movie_id": 3, "revenue": 2060000, "release_date": dt.date(1993, 1, 1)}]))
    rows = advanced.yoy_revenue_growth(spark, folder).collect()
    assert [r.revenue_millions for r in rows] == [Decimal("0.0"), Decimal("1.0"), Decimal("2.1")]
    assert [r.yoy_growth_pct for r in rows] == [None, None, Decimal("110.0")]


def test_month_label_and_decade(spark, movies_of, table_folder):
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "budget": 10, "revenue": 20, "release_date": dt.date(1999, 12, 31)},
        {"movie_id": 2, "budget": 10, "revenue": 20, "release_date": dt.date(2000, 5, 1)}]))
    months = [r.release_month for r in business.release_month_performance(spark, folder).collect()]
    assert months == ["05 - May      ", "12 - December "]
    assert [r.decade for r in business.decade_trends(spark, folder).collect()] == [1990, 2000]


def test_only_exact_director_job_counts(spark, movies_of, credits_of, table_folder):
    crew = ('[{"name": "D", "job": "Director"}, {"name": "L", "job": "director"}, '
            '{"name": "A", "job": "Art Director"}]')
    movies = movies_of([{"movie_id": i, "budget": 10, "revenue": 30, "vote_average": Decimal("7.5"),
                         "vote_count": 1000} for i in (1, 2, 3)])
    credits = credits_of([{"movie_id": i, "crew_raw": crew} for i in (1, 2, 3)])
    folder = table_folder(movies=movies, credits=credits)
    assert [r.director_name for r in advanced.director_roi(spark, folder).collect()] == ["D"]


def test_cast_order_text_and_missing(spark, movies_of, credits_of, table_folder):
    cast = ('[{"name": "a", "order": 0}, {"name": "b", "order": "2"}, {"name": "c", "order": 3}, '
            '{"name": "d"}]')
    movies = movies_of([{"movie_id": i, "revenue": 10} for i in range(5)])
    credits = credits_of([{"movie_id": i, "cast_raw": cast} for i in range(5)])
    folder = table_folder(movies=movies, credits=credits)
    assert sorted(r.actor_name for r in advanced.top_actors(spark, folder).collect()) == ["a", "b"]


def test_genre_ids_as_text_and_repeats(spark, movies_of, table_folder):
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "genres_raw": '[{"id": "18", "name": "Drama"}, {"id": 18, "name": "Drama"}]'},
        {"movie_id": 2, "genres_raw": None}, {"movie_id": 3, "genres_raw": "[]"}]))
    assert [tuple(r) for r in prepare.build_movie_genres(spark, folder).collect()] == [(1, 18)]
    assert [tuple(r) for r in prepare.build_genres(spark, folder).collect()] == [(18, "Drama")]


@pytest.mark.parametrize("bad", ["", '{"id": 1, "name": "x"}', '[{"id": 1'])
def test_genre_list_that_is_not_an_array_fails(spark, movies_of, table_folder, bad):
    folder = table_folder(movies=movies_of([{"movie_id": 1, "genres_raw": bad}]))
    with pytest.raises(Exception):
        prepare.build_genres(spark, folder).collect()


def test_json_validation_quarantines_bad_text(spark, movies_of, credits_of, table_folder):
    bad = ["", "[1]", '{"a": 1}', '[{"a": 1}', '[{"a": 1}] trailing']
    good = ["[]", '[{"id": 1, "name": "x"}]', '[{"a": {"b": 1}}]']
    movies = movies_of([{"movie_id": i, "genres_raw": t} for i, t in enumerate(bad + good)])
    folder = table_folder(movies=movies, credits=credits_of([{"movie_id": 0}]))
    flagged = sorted(r.movie_id for r in quality.validate_json_columns(spark, folder).collect())
    assert flagged == list(range(len(bad)))


def test_preparation_rerun_adds_no_genre_rows(spark, small_dir):
    row = {r.target: r for r in prepare.append_genres_idempotent(spark, small_dir).collect()}
    for target in ("genres", "movie_genres"):
        assert row[target].second_run_rows == 0
        assert row[target].final_rows == row[target].first_run_rows > 0


def test_text_fill_keeps_blank_strings(spark, movies_of, table_folder):
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "overview": None, "tagline": "  ", "homepage": ""}]))
    r = prepare.clean_movies(spark, folder).first()
    assert (r.overview, r.tagline, r.homepage) == ("", "  ", "")
    assert quality.null_zero_audit(spark, folder).first().null_overview == 1


def test_written_tables_of_validation_and_undated_films(spark, movies_of, credits_of, table_folder, tmp_path):
    drama = '[{"id": 18, "name": "Drama"}]'
    movies = movies_of([{"movie_id": 1, "genres_raw": drama, "original_language": "en", "release_date": dt.date(2001, 1, 1)},
                        {"movie_id": 2, "genres_raw": drama, "original_language": "en"}, {"movie_id": 3, "genres_raw": "[1]"}])
    folder = table_folder(movies=movies, credits=credits_of([{"movie_id": 1}]))
    quality.validate_json_columns(spark, folder, str(tmp_path / "out"))
    clean = str(tmp_path / "out")
    assert {r.movie_id for r in spark.read.parquet(f"{clean}/movies.parquet").collect()} == {1, 2}
    assert [r.films for r in genre_reports.language_genre_summary(spark, clean).collect()] == [1]
