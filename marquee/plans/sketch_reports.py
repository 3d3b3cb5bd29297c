"""Approximate reports: percentiles, distinct counts and frequent actors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_lists import parse_list
from marquee.functions.text import folded_title
from marquee.operators.genres import build_movie_genres
from marquee.operators.joins import lookup_join
from marquee.operators.people import cast_rows
from marquee.operators.sketches import heavy_hitters
from marquee.plans.catalog import Catalog
from marquee.functions.decimals import rounded_ratio
from marquee.operators.similarity import similar_pairs
from marquee.schemas import CAST_ELEMENT, KEYWORD_ELEMENT
from marquee.session import ship_package
from marquee.sources.tables import read_table


def approx_rating_percentiles(spark: SparkSession, folder: str, votes_over: int = 500,
                              accuracy: int = 10_000) -> DataFrame:
    """Ratings at p = 0.01 ... 0.99 among well-voted films, from one quantile sketch.

    ``accuracy`` 10,000 bounds the rank error by n / 10,000.
    """
    movies = read_table(spark, folder, "movies")
    ps = [i / 100 for i in range(1, 100)]
    qs = movies.where((F.col("vote_count") > votes_over) & F.col("vote_average").isNotNull()).agg(
        F.percentile_approx("vote_average", ps, accuracy).alias("q"))
    return qs.select(F.posexplode("q").alias("i", "vote_average")).select(
        ((F.col("i") + 1).cast("decimal(3,0)") * F.lit(Decimal("0.01"))).cast("decimal(3,2)").alias("p"),
        "vote_average")


def approx_distinct_people_per_genre(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cast names per genre (HyperLogLog++, ~1% standard error)."""
    cat = Catalog.read(spark, folder)
    people = cast_rows(cat.credits).select("movie_id", "actor_name").distinct()
    bridge = lookup_join(build_movie_genres(cat.movies), cat.genres, "genre_id")
    return (
        people.join(bridge, "movie_id")
        .groupBy("genre_name")
        .agg(F.approx_count_distinct("actor_name", rsd).alias("approx_people"))
    )


def approx_frequent_actors(spark: SparkSession, folder: str, billing_below: int = 3,
                           share: float = 0.0005, counters: int = 4000) -> DataFrame:
    """Actors holding a large share of top-billed credits, from Misra-Gries summaries.

    Items are the cast elements billed below ``billing_below`` of distinct
    credits rows; copies of a row are removed on (movie_id, list position),
    narrow rows rather than raw JSON.
    """
    ship_package(spark)
    credits = read_table(spark, folder, "credits")
    items = (
        credits.select("movie_id", F.posexplode(parse_list("cast_raw", CAST_ELEMENT, "cast_raw")))
        .select("movie_id", "pos", F.col("col")["name"].alias("actor_name"),
                F.col("col")["order"].cast("int").alias("billing_order"))
        .distinct()
        .where(F.col("billing_order") < billing_below)
    )
    return heavy_hitters(items, "actor_name", share, counters).select(
        F.col("item").alias("actor_name"), F.col("estimate").alias("estimated_credits"))


def title_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by two or more films once case, spacing and Unicode form are ignored."""
    ship_package(spark)
    movies = read_table(spark, folder, "movies").select("movie_id", "title").distinct()
    return (
        movies.withColumn("normalized_title", folded_title("title"))
        .groupBy("normalized_title")
        .agg(F.count_distinct("movie_id").alias("films"),
             F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
        .where(F.col("films") >= 2)
    )


def similar_movies_by_keywords(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of distinct films whose keyword-id sets have Jaccard index >= ``threshold``.

    A film's set is the distinct keyword ids of its list (numbers or numeric
    strings); copies of a film row form one film; empty lists are left out.
    """
    movies = read_table(spark, folder, "movies")
    ids = F.transform(parse_list("keywords_raw", KEYWORD_ELEMENT, "keywords_raw"),
                      lambda e: e["id"].cast("int"))
    sets = (
        movies.select("movie_id", F.explode(ids).alias("kw")).where(F.col("kw").isNotNull())
        .distinct()
        .groupBy("movie_id").agg(F.array_sort(F.collect_list("kw")).alias("keywords"))
    )
    pairs = similar_pairs(sets, "movie_id", "keywords", threshold)
    return pairs.select(
        F.col("id_a").alias("movie_id_a"), F.col("id_b").alias("movie_id_b"),
        F.col("shared").cast("int").alias("shared"),
        rounded_ratio(F.col("shared"), F.col("union"), 4, 5).alias("jaccard"))
