"""Edge cases of release planning, director records and film documents, on films made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marquee.plans import film_documents, market, people
from marquee.sources.tables import read_table

DRAMA, BOTH = '[{"id":1,"name":"Drama"}]', '[{"id":1,"name":"Drama"},{"id":"2","name":"War"},{"id":1,"name":"Drama"}]'
DAY = dt.date(2001, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rivals_within_a_week(spark, movies_of, table_folder):
    films = [(1, 0, 5_000_000, BOTH), (2, 7, None, BOTH), (2, 7, None, BOTH), (3, 8, 4_050_000, DRAMA), (4, None, 9, DRAMA), (5, 0, -3, DRAMA)]
    folder = table_folder(movies=movies_of([
        {"movie_id": i, "release_date": None if d is None else DAY + dt.timedelta(d), "budget": b, "genres_raw": g}
        for i, d, b, g in films]))
    got = {(r.movie_id, r.genre_id): (r.rivals, r.rival_budget_millions) for r in market.release_competition(spark, folder).collect()}
    assert got == {(1, 1): (2, Decimal("0.0")), (1, 2): (1, Decimal("0.0")), (2, 1): (3, Decimal("9.1")), (2, 2): (1, Decimal("5.0")),
                   (3, 1): (1, Decimal("0.0")), (5, 1): (2, Decimal("5.0"))}


def test_cube_counts_a_film_once_per_cell(spark, movies_of, table_folder):
    two = '[{"iso_3166_1":"DE","name":"Germany"},{"iso_3166_1":"FR"},{"iso_3166_1":"DE"},{"name":"nowhere"}]'
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "release_date": DAY, "budget": 1, "revenue": 1_000_000, "genres_raw": BOTH, "production_countries_raw": two},
        {"movie_id": 2, "revenue": 50_000}]))
    cube = {(r.decade, r.country, r.genre_name): (r.films, r.revenue_millions) for r in market.box_office_cube(spark, folder).collect()}
    assert cube.pop((None, None, None)) == (2, Decimal("1.1"))
    assert set(cube.values()) == {(1, Decimal("1.0"))}
    assert len(cube) == 2 * 3 * 3 - 1


def test_directors_films_in_order(spark, movies_of, credits_of, table_folder):
    crew = '[{"name":"%s","job":"Director"},{"name":"%s","job":"Director"},{"name":"Zoe","job":"director"}]'
    dates = {1: DAY, 2: DAY, 3: dt.date(2000, 5, 1), 4: None, 5: dt.date(2003, 1, 1)}
    folder = table_folder(
        movies=movies_of([{"movie_id": i, "release_date": d, "budget": 100, "revenue": 100 * i} for i, d in dates.items()] * 2),
        credits=credits_of([{"movie_id": i, "crew_raw": crew % ("Ann", "Bo" if i in (2, 5) else "Ann")} for i in dates] * 2))
    got = {(r[0], r[1]): r[2:] for r in rows(people.director_track_record(spark, folder))}
    roi = {i: Decimal(i).quantize(Decimal("0.0001")) for i in dates}
    assert got == {
        ("Ann", 3): (1, dates[3], roi[3], None, None, Decimal("3.00")),
        ("Ann", 1): (2, DAY, roi[1], 245, Decimal("-2"), Decimal("2.00")),
        ("Ann", 2): (3, DAY, roi[2], 0, Decimal("1"), Decimal("2.00")),
        ("Ann", 5): (4, dates[5], roi[5], 730, Decimal("3"), Decimal("2.75")),
        ("Bo", 2): (1, DAY, roi[2], None, None, Decimal("2.00")),
        ("Bo", 5): (2, dates[5], roi[5], 730, Decimal("3"), Decimal("3.50"))}


def test_films_with_broken_lists_are_set_aside(spark, movies_of, credits_of, table_folder, tmp_path):
    cast = '[{"name":"B","order":"1"},{"name":"A"},{"name":"C","order":0},{"name":"B","order":0},{"order":2},{"name":"D","order":10}]'
    folder = table_folder(
        movies=movies_of([{"movie_id": 1, "title": "whole", "genres_raw": BOTH, "release_date": DAY},
                          {"movie_id": 2, "keywords_raw": "[1]"}, {"movie_id": 3, "genres_raw": None},
                          {"movie_id": 4, "production_companies_raw": "[{}] x"}]),
        credits=credits_of([{"movie_id": 1, "cast_raw": cast, "crew_raw": '[{"name":"Z","job":"Director"},{"name":"Y","job":"Editor"}]'},
                            {"movie_id": 4, "crew_raw": ""}, {"movie_id": 9}]))
    out = str(tmp_path / "out")
    got = rows(film_documents.build_film_documents(spark, folder, out))
    assert got == [(1, "whole", 2001, ["Drama", "War"], [], [], ["Z"], ["B", "C", "D", "A"]), (3, "untitled", None, [], [], [], [], [])]
    assert rows(read_table(spark, out, "film_quarantine").drop("title")) == [
        (2, ["keywords_raw"]), (4, ["production_companies_raw", "crew_raw"])]
