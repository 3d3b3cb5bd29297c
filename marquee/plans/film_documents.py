"""One nested document per film, made from the JSON lists of both exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_lists import try_list
from marquee.operators.people import DIRECTOR_JOB
from marquee.schemas import CAST_ELEMENT, CREW_ELEMENT, GENRE_ELEMENT
from marquee.sources.scratch import StagedTables, new_run_folder
from marquee.sources.tables import read_table, write_table

MOVIE_LISTS = {"genres_raw": GENRE_ELEMENT, "keywords_raw": GENRE_ELEMENT, "production_companies_raw": GENRE_ELEMENT}
CREDITS_LISTS = {"cast_raw": CAST_ELEMENT, "crew_raw": CREW_ELEMENT}


def _checked(table: DataFrame, lists: dict[str, str], *cols: str) -> DataFrame:
    """One row per film with its lists parsed, and the names of the columns that hold no list of objects."""
    parsed = table.select("movie_id", *cols, *[
        F.struct(F.col(c).isNotNull().alias("given"), try_list(c, schema).alias("list")).alias(c) for c, schema in lists.items()])
    broken = F.array_compact(F.array(*[
        F.when(F.col(c)["given"] & F.col(c)["list"].isNull(), F.lit(c)) for c in lists]))
    return parsed.select("movie_id", *cols, broken.alias("broken"), *[
        F.coalesce(F.col(c)["list"], F.array()).alias(c) for c in lists]).dropDuplicates(["movie_id"])


def _names(elements: Column | str) -> Column:
    return F.array_distinct(F.array_compact(F.transform(elements, lambda e: e["name"])))


def build_film_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every film with its genres, keywords, companies, directors and actors as lists of names.

    Each list is parsed once and checked on the way.  Films with a broken list go
    to ``out``/film_quarantine with the names of the failing columns; all others to
    ``out``/film_documents.  Actors are in billing order, other names in
    code-point order; a list without names is empty.
    """
    movies = _checked(read_table(spark, folder, "movies"), MOVIE_LISTS, "title", "release_date")
    credits = _checked(read_table(spark, folder, "credits"), CREDITS_LISTS).withColumnRenamed("broken", "broken_credits")
    films = movies.join(credits, "movie_id", "left")
    billed = F.array_sort(F.transform("cast_raw", lambda e: F.struct(
        e["order"].isNull().alias("unbilled"), e["order"].cast("int").alias("order"), e["name"].alias("name"))))
    directors = F.filter("crew_raw", lambda e: e["job"] == DIRECTOR_JOB)
    tables = StagedTables(spark, "film-documents")
    checked = tables.write(films.select(
        "movie_id", "title", F.year("release_date").alias("release_year"),
        *[F.array_sort(_names(c)).alias(name) for c, name in zip(MOVIE_LISTS, ("genres", "keywords", "companies"))],
        F.coalesce(F.array_sort(_names(directors)), F.array()).alias("directors"),
        F.coalesce(_names(billed), F.array()).alias("actors"),
        F.concat("broken", F.coalesce("broken_credits", F.array())).alias("failing_columns")), "checked")
    out = out or new_run_folder(spark, "film-documents")
    write_table(checked.where(F.size("failing_columns") > 0).select("movie_id", "title", "failing_columns"), out, "film_quarantine")
    write_table(checked.where(F.size("failing_columns") == 0).drop("failing_columns"), out, "film_documents")
    tables.drop("checked")
    return read_table(spark, out, "film_documents")
