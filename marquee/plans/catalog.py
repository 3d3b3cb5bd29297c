"""The catalogue bundle every report reads.

``Catalog.read(spark, folder)`` accepts either a folder of raw exports
(``movies``, ``credits``) or a folder written by the preparation job, which
also holds ``genres`` and the film-by-genre facts, and carries roi and profit on ``movies``.  From raw
exports the preparation is a lazy projection, so reports still read only the
columns they need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.cleaning import prepare_movies
from marquee.operators.genres import build_genres, genre_rows
from marquee.operators.joins import bounded_broadcast
from marquee.sources.tables import read_optional, read_table


class Catalog:
    """Prepared movies, credits and the genre lookup of one catalogue."""

    def __init__(self, movies: DataFrame, credits: DataFrame | None,
                 genres: DataFrame | None = None, raw_movies: DataFrame | None = None,
                 facts: DataFrame | None = None):
        self.movies = movies
        self.credits = credits
        self._genres = genres
        self.raw_movies = raw_movies
        self._facts = facts

    @classmethod
    def from_raw(cls, movies: DataFrame, credits: DataFrame | None = None) -> "Catalog":
        return cls(prepare_movies(movies), credits, None, movies)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, with_credits: bool = True) -> "Catalog":
        movies = read_table(spark, folder, "movies")
        credits = read_table(spark, folder, "credits") if with_credits else None
        if "roi" in movies.columns:
            return cls(movies, credits, read_optional(spark, folder, "genres"),
                       facts=read_optional(spark, folder, "movie_genre_facts"))
        return cls.from_raw(movies, credits)

    @cached_property
    def genres(self) -> DataFrame:
        """Genre lookup, fetched once and broadcast when it is small."""
        source = self._genres if self._genres is not None else build_genres(self.movies)
        return bounded_broadcast(source)

    def genre_rows(self, *cols: str) -> DataFrame:
        """Film rows (repeats kept) times their distinct genres, with genre_name.

        They come from the stored facts if those hold the columns, else from the JSON lists.
        """
        if self._facts is not None and set(cols) <= set(self._facts.columns):
            return self._facts.select(*cols, "genre_id", "genre_name")
        return genre_rows(self.movies, self.genres, *cols)
