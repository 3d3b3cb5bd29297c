"""Genre dashboards: genre by year, genre by language and genre co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.decimals import exact_sum, mean_of, rounded_ratio
from marquee.operators.genres import build_movie_genres
from marquee.operators.joins import bounded_broadcast
from marquee.plans.catalog import Catalog

MILLION = 1_000_000


def genre_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and release year: films, revenue in millions, mean rating, films with roi."""
    cat = Catalog.read(spark, folder, with_credits=False)
    rows = cat.genre_rows("movie_id", "release_date", "revenue", "vote_average", "vote_count",
                          "roi").where(F.col("release_date").isNotNull())
    earning = F.when(F.col("revenue") > 0, F.col("revenue"))
    rated = F.when(F.col("vote_count") > 0, F.col("vote_average"))
    return (
        rows.groupBy("genre_name", F.year("release_date").alias("release_year"))
        .agg(F.count("*").alias("films"),
             rounded_ratio(F.coalesce(exact_sum(earning), F.lit(0)), F.lit(MILLION), 1, 24)
             .alias("revenue_millions"),
             mean_of(rated, 2, 6, scale=1).alias("avg_rating"),
             F.count("roi").alias("films_with_roi"))
    )


def language_genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Films and mean rating per original language and genre, with the genre's share.

    Films without a release date are left out, as in :func:`genre_year_summary`.
    share_pct is taken over the per-(language, genre) aggregate, so the
    window sees one row per genre of a language.
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    rows = cat.genre_rows("movie_id", "original_language", "vote_average", "vote_count", "release_date").where(
        "release_date is not null")
    rated = F.when(F.col("vote_count") > 0, F.col("vote_average"))
    grouped = rows.groupBy("original_language", "genre_name").agg(
        F.count("*").alias("films"), mean_of(rated, 2, 6, scale=1).alias("avg_rating"))
    language_total = F.sum("films").over(Window.partitionBy("original_language"))
    return grouped.withColumn(
        "share_pct", rounded_ratio(F.col("films") * 100, language_total, 2, 7))


def genre_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often two genres are given to the same film, with their Jaccard index.

    Films are first grouped by their whole genre set, so pairs are expanded
    once per distinct set (a few hundred sets) rather than once per film.
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    bridge = build_movie_genres(cat.movies)
    sets = (
        bridge.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_id")).alias("genre_set"))
        .groupBy("genre_set").agg(F.count("*").alias("set_films"))
    )
    pairs = (
        sets.select("set_films", F.explode("genre_set").alias("genre_a"), "genre_set")
        .select("set_films", "genre_a", F.explode("genre_set").alias("genre_b"))
        .where(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b").agg(F.sum("set_films").alias("films"))
    )
    per_genre = bounded_broadcast(bridge.groupBy("genre_id").agg(F.count("*").alias("genre_films")))
    names = cat.genres
    a_films = per_genre.select(F.col("genre_id").alias("genre_a"), F.col("genre_films").alias("fa"))
    b_films = per_genre.select(F.col("genre_id").alias("genre_b"), F.col("genre_films").alias("fb"))
    return (
        pairs.join(a_films, "genre_a").join(b_films, "genre_b")
        .join(names.select(F.col("genre_id").alias("genre_a"), F.col("genre_name").alias("name_a")), "genre_a")
        .join(names.select(F.col("genre_id").alias("genre_b"), F.col("genre_name").alias("name_b")), "genre_b")
        .select("genre_a", "genre_b", "name_a", "name_b", F.col("films").cast("bigint"),
                (F.col("films") / (F.col("fa") + F.col("fb") - F.col("films"))).cast("double").alias("jaccard"))
    )
