"""Data-quality checks: load verification, audits and validation of the exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_lists import is_array_of_objects
from marquee.operators.genres import build_movie_genres
from marquee.plans.catalog import Catalog
from marquee.sources.scratch import new_run_folder
from marquee.sources.tables import read_table, write_table


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the movies and credits tables, every row counted."""
    movies = read_table(spark, folder, "movies")
    credits = read_table(spark, folder, "credits")
    return (
        movies.agg(F.count("*").alias("row_count")).select(F.lit("movies").alias("table_name"), "row_count")
        .unionAll(credits.agg(F.count("*").alias("row_count")).select(F.lit("credits"), "row_count"))
    )


def preview_movies(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any n catalogue rows, projected onto six columns, as a quick look."""
    return read_table(spark, folder, "movies").select(
        "movie_id", "title", "budget", "revenue", "vote_average", "release_date").limit(n)


def null_zero_audit_of(movies: DataFrame) -> DataFrame:
    """Counts of missing and zero values on raw (uncleaned) film rows, in one pass."""
    b, r = F.col("budget"), F.col("revenue")
    return movies.agg(
        F.count("*").alias("total_movies"),
        F.count_if(b == 0).alias("zero_budget"),
        F.count_if(r == 0).alias("zero_revenue"),
        F.count_if((b > 0) & (r > 0)).alias("usable_for_roi"),
        F.count_if(F.col("overview").isNull()).alias("null_overview"),
        F.count_if(F.col("tagline").isNull()).alias("null_tagline"),
        F.count_if(F.col("release_date").isNull()).alias("null_release_date"),
        F.count_if(F.col("runtime").isNull()).alias("null_runtime"),
        F.count_if(F.col("original_language").isNull()).alias("null_language"),
    )


def null_zero_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and zero values in the raw catalogue, before any cleaning."""
    return null_zero_audit_of(read_table(spark, folder, "movies"))


def list_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The genre lookup ordered by name (binary order), then id."""
    cat = Catalog.read(spark, folder, with_credits=False)
    return cat.genres.select("genre_id", "genre_name").orderBy("genre_name", "genre_id")


def count_genre_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the film-genre bridge (distinct film-genre pairs)."""
    movies = read_table(spark, folder, "movies")
    return build_movie_genres(movies).agg(F.count("*").alias("total_mappings"))


def roi_spot_check(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n highest return multiples, with no budget floor."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.where(F.col("roi").isNotNull())
        .orderBy(F.col("roi").desc(), F.col("movie_id").asc())
        .limit(n)
        .select("movie_id", "title", "budget", "revenue", "profit", "roi")
    )


def derived_coverage_of(movies: DataFrame) -> DataFrame:
    return movies.agg(F.count("*").alias("total"),
                      F.count("roi").alias("has_roi"),
                      F.count("profit").alias("has_profit"))


def derived_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows that received a derived roi and profit."""
    return derived_coverage_of(Catalog.read(spark, folder, with_credits=False).movies)


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    # Only ids seen twice need a whole-row comparison, so whole rows are
    # shuffled for those ids alone.
    repeated = df.groupBy("movie_id").count().where(F.col("count") >= 2).select("movie_id")
    copies = df.join(repeated, "movie_id", "left_semi")
    return (
        copies.groupBy(*df.columns).count()
        .groupBy("movie_id")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .select(F.lit(table).alias("table_name"), "movie_id", F.col("copies").cast("bigint"),
                (F.col("variants") == 1).alias("identical"))
    )


def duplicate_movie_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Film ids that occur more than once per raw table, and whether the copies agree."""
    return _duplicates(read_table(spark, folder, "movies"), "movies").unionByName(
        _duplicates(read_table(spark, folder, "credits"), "credits"))


JSON_CHECKED = [("movies", "genres_raw"), ("credits", "cast_raw"), ("credits", "crew_raw")]


def json_failures(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose ``column`` is non-null and not a JSON array of objects."""
    return df.where(F.col(column).isNotNull() & ~is_array_of_objects(column)).select(
        F.lit(table).alias("table_name"), "movie_id", F.lit(column).alias("column_name"),
        F.col(column).alias("raw_value"))


def clean_json_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Only the rows whose checked columns are null or valid JSON arrays of objects."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & (F.col(c).isNull() | is_array_of_objects(c))
    return df.where(ok)


def validate_json_columns(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine of rows whose genre, cast or crew text is not a JSON array of objects.

    The quarantine is written to ``out``/json_quarantine; the rows that the
    parsing jobs can take go to ``out``/movies and ``out``/credits.
    """
    out = out or new_run_folder(spark, "validate-json")
    tables = {"movies": read_table(spark, folder, "movies"),
              "credits": read_table(spark, folder, "credits")}
    failures = [json_failures(tables[table], table, column) for table, column in JSON_CHECKED]
    write_table(reduce(DataFrame.unionByName, failures), out, "json_quarantine")
    for name, df in tables.items():
        write_table(clean_json_rows(df, [c for t, c in JSON_CHECKED if t == name]), out, name)
    return read_table(spark, out, "json_quarantine")


def orphan_credits_check(spark: SparkSession, folder: str) -> DataFrame:
    """Films without a credits record, and credits records without a film."""
    film_ids = read_table(spark, folder, "movies").select("movie_id").distinct().withColumn("in_movies", F.lit(True))
    credit_ids = read_table(spark, folder, "credits").select("movie_id").distinct().withColumn("in_credits", F.lit(True))
    both = film_ids.join(credit_ids, "movie_id", "full_outer")
    return both.where(F.col("in_movies").isNull() | F.col("in_credits").isNull()).select(
        F.when(F.col("in_credits").isNull(), "movie_without_credits")
        .otherwise("credits_without_movie").alias("issue"),
        "movie_id")
