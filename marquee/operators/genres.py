"""Genre lookup, film-genre bridge and genre rows from the JSON genre lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.json_lists import parse_list
from marquee.operators.joins import lookup_join
from marquee.schemas import GENRE_ELEMENT


def _genre_id(element: Column) -> Column:
    return F.when(
        element["id"].isNull(),
        F.raise_error(F.lit("genre element without an id")),
    ).otherwise(element["id"].cast("int"))


def genre_elements(movies: DataFrame, *cols: str) -> DataFrame:
    """One row per element of each film's genre list: ``cols``, genre_id, genre_name.

    Null and '[]' lists give no rows; text that is not a JSON array, or an
    element without an id, fails the job.
    """
    parsed = parse_list("genres_raw", GENRE_ELEMENT, "genres_raw")
    return (
        movies.select(*cols, F.explode(parsed).alias("g"))
        .select(*cols, _genre_id(F.col("g")).alias("genre_id"),
                F.col("g")["name"].alias("genre_name"))
    )


def build_genres(movies: DataFrame) -> DataFrame:
    """Genre lookup: one row per distinct genre_id with its name.

    If an id came with several names the smallest is kept, so the result is
    deterministic.  Partial aggregation keeps the shuffle to one row per id
    and input partition.
    """
    return (
        genre_elements(movies)
        .groupBy("genre_id")
        .agg(F.min("genre_name").alias("genre_name"))
    )


def genre_ids(movies: DataFrame) -> Column:
    """The distinct genre ids of a film row's genre list, as an array."""
    parsed = parse_list("genres_raw", GENRE_ELEMENT, "genres_raw")
    return F.array_distinct(F.transform(parsed, _genre_id))


def build_movie_genres(movies: DataFrame) -> DataFrame:
    """Film-genre bridge: one row per distinct (movie_id, genre_id)."""
    return (
        movies.select("movie_id", F.explode(genre_ids(movies)).alias("genre_id"))
        .distinct()
    )


def genre_rows(movies: DataFrame, genres: DataFrame, *cols: str) -> DataFrame:
    """Each film row (repeats kept) once per distinct genre id in its list.

    The genre of a row comes from the row's own list, so no shuffle join with
    the bridge is needed; names come from the (small, broadcast) lookup.
    Films without genres drop out.
    """
    exploded = movies.select(*cols, F.explode(genre_ids(movies)).alias("genre_id"))
    return lookup_join(exploded, genres, "genre_id")
