"""Exploratory reports: leaderboards and grouped summaries of the catalogue.

Every function takes a Spark session and the folder holding the catalogue
tables (raw exports or a prepared catalogue) and returns a lazy DataFrame.
Means are exact and rounded half away from zero; leaderboards break ties on
movie_id so that results are deterministic.  Leaderboards end in
``orderBy(...).limit(n)``, which Spark runs as a per-partition top-k
(TakeOrderedAndProject) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.decimals import mean_of, scaled_to
from marquee.plans.catalog import Catalog

MILLION = 1_000_000


def _millions(col: str, places: int = 1, precision: int = 20):
    return scaled_to(col, MILLION, places, precision)


def top_grossing(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n highest-revenue film rows, money in millions to one place."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.where(F.col("revenue") > 0)
        .orderBy(F.col("revenue").desc(), F.col("movie_id").asc())
        .limit(n)
        .select("movie_id", "title",
                _millions("revenue").alias("revenue_millions"),
                _millions("budget").alias("budget_millions"),
                "vote_average")
    )


def genre_ratings(spark: SparkSession, folder: str, votes_over: int = 100) -> DataFrame:
    """Mean rating and votes per genre over films with more than ``votes_over`` votes."""
    cat = Catalog.read(spark, folder, with_credits=False)
    rows = cat.genre_rows("movie_id", "vote_average", "vote_count").where(
        F.col("vote_count") > votes_over)
    return (
        rows.groupBy("genre_name")
        .agg(F.count("*").alias("total_movies"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"),
             mean_of("vote_count", 0, 14).alias("avg_votes"))
        .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("genre_name").asc())
    )


def releases_per_year(spark: SparkSession, folder: str, since: str = "1995-01-01") -> DataFrame:
    """Releases and mean rating per calendar year from ``since`` on."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.where(F.col("release_date") >= F.lit(since).cast("date"))
        .groupBy(F.year("release_date").alias("release_year"))
        .agg(F.count("*").alias("movies_released"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"))
        .orderBy(F.col("release_year").desc())
    )


def top_profit(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most profitable film rows, money in millions."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.where(F.col("profit").isNotNull())
        .orderBy(F.col("profit").desc(), F.col("movie_id").asc())
        .limit(n)
        .select("movie_id", "title",
                _millions("budget").alias("budget_millions"),
                _millions("revenue").alias("revenue_millions"),
                _millions("profit").alias("profit_millions"),
                "roi")
    )


def top_roi(spark: SparkSession, folder: str, min_budget: int = MILLION, n: int = 10) -> DataFrame:
    """The n best return multiples among films budgeted at ``min_budget`` or more."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.where(F.col("roi").isNotNull() & (F.col("budget") >= min_budget))
        .orderBy(F.col("roi").desc(), F.col("movie_id").asc())
        .limit(n)
        .select("movie_id", "title",
                _millions("budget", 2).alias("budget_millions"),
                _millions("revenue", 2).alias("revenue_millions"),
                "roi")
    )


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Films per genre with mean return multiple and mean rating."""
    cat = Catalog.read(spark, folder, with_credits=False)
    return (
        cat.genre_rows("movie_id", "roi", "vote_average")
        .groupBy("genre_name")
        .agg(F.count("*").alias("total_movies"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"))
        .orderBy(F.col("total_movies").desc(), F.col("genre_name").asc())
    )


def language_distribution(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n original languages (exact text, null its own group) with most films."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.groupBy("original_language")
        .agg(F.count("*").alias("total_movies"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"))
        .orderBy(F.col("total_movies").desc(), F.col("original_language").asc_nulls_last())
        .limit(n)
    )


def most_voted(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n film rows with most votes; a null count sorts as the largest."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.orderBy(F.col("vote_count").desc_nulls_first(), F.col("movie_id").asc())
        .limit(n)
        .select("movie_id", "title", "vote_count", "vote_average",
                F.year("release_date").alias("year"))
    )
