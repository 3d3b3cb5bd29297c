"""People tables and career reports built from the cast and crew lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.decimals import exact_sum, mean_of, rounded_ratio, unscaled
from marquee.functions.json_lists import parse_list
from marquee.operators import people as people_ops
from marquee.plans.catalog import Catalog
from marquee.schemas import CREW_ELEMENT
from marquee.sources.scratch import new_run_folder
from marquee.sources.tables import read_table, write_table

MILLION = 1_000_000


def _one_row_per_film(movies: DataFrame) -> DataFrame:
    # Rows equal in movie_id are copies, so any one of them stands for the film.
    return movies.select("movie_id", "roi", "revenue", "vote_average", "vote_count",
                         "release_date").dropDuplicates(["movie_id"])


def _written(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> DataFrame:
    out = out or new_run_folder(spark, name)
    write_table(df, out, name)
    return read_table(spark, out, name)


def director_credits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """People table of directors: distinct (movie_id, director_name)."""
    credits = read_table(spark, folder, "credits")
    return _written(spark, people_ops.director_credits(credits), out, "director_credits")


def cast_credits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """People table of cast members: distinct (movie_id, actor_name, billing_order)."""
    credits = read_table(spark, folder, "credits")
    return _written(spark, people_ops.cast_credits(credits), out, "cast_credits")


def director_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each director's films in order of release, with the change of return and its running mean.

    Only films with a release date and a return multiple count.  Films are numbered
    within a director's year and carry on from the totals of earlier years, so a name
    with very many films is spread over its years.
    """
    cat = Catalog.read(spark, folder)
    films = _one_row_per_film(cat.movies).where("release_date is not null and roi is not null").select(
        "movie_id", "release_date", "roi", F.year("release_date").alias("year"))
    pairs = people_ops.director_credits(cat.credits).join(films, "movie_id")
    career = Window.partitionBy("director_name").orderBy("year")
    earlier = career.rowsBetween(Window.unboundedPreceding, -1)
    years = pairs.groupBy("director_name", "year").agg(
        F.count("*").alias("films"), F.sum("roi").alias("total"), F.max(F.struct("release_date", "movie_id", "roi")).alias("last")
    ).select("director_name", "year", F.sum("films").over(earlier).alias("films_before"),
             F.sum("total").over(earlier).alias("roi_before"), F.lag("last").over(career).alias("last_before"))
    in_year = Window.partitionBy("director_name", "year").orderBy("release_date", "movie_id")
    number = F.row_number().over(in_year) + F.coalesce("films_before", F.lit(0))
    total = F.sum("roi").over(in_year.rowsBetween(Window.unboundedPreceding, 0)) + F.coalesce("roi_before", F.lit(0))
    film = F.struct("release_date", "movie_id", "roi")
    numbered = pairs.join(years, ["director_name", "year"]).select(
        "director_name", "movie_id", number.cast("int").alias("film_number"), "release_date", "roi",
        F.coalesce(F.lag(film).over(in_year), "last_before").alias("previous"), total.alias("total"))
    return numbered.select(
        "director_name", "movie_id", "film_number", "release_date", "roi",
        F.date_diff("release_date", F.col("previous.release_date")).alias("days_since_previous"),
        (F.col("roi") - F.col("previous.roi")).cast("decimal(13,4)").alias("roi_change"),
        rounded_ratio(unscaled("total", 4), F.col("film_number") * 10_000, 2, 16).alias("avg_roi_so_far"))


def director_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Career totals for every director over distinct films, no thresholds."""
    cat = Catalog.read(spark, folder)
    films = _one_row_per_film(cat.movies)
    rated = F.when(F.col("vote_count") > 0, F.col("vote_average"))
    return (
        people_ops.director_credits(cat.credits).join(films, "movie_id")
        .groupBy("director_name")
        .agg(F.count("*").alias("films"),
             F.count("roi").alias("films_with_roi"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"),
             mean_of(rated, 2, 6, scale=1).alias("avg_rating"),
             rounded_ratio(exact_sum("revenue"), F.lit(MILLION), 1, 24).alias("total_revenue_millions"),
             F.min(F.year("release_date")).alias("first_year"),
             F.max(F.year("release_date")).alias("last_year"))
    )


def actor_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Career totals for every actor over distinct films, with lead-role counts."""
    cat = Catalog.read(spark, folder)
    films = _one_row_per_film(cat.movies)
    per_film = (
        people_ops.cast_rows(cat.credits)
        .groupBy("actor_name", "movie_id")
        .agg(F.max(F.col("billing_order") == 0).alias("lead"))
    )
    rated = F.when(F.col("vote_count") > 0, F.col("vote_average"))
    return (
        per_film.join(films, "movie_id")
        .groupBy("actor_name")
        .agg(F.count("*").alias("films"),
             F.count_if(F.col("lead")).alias("lead_roles"),
             rounded_ratio(exact_sum("revenue"), F.lit(MILLION), 1, 24).alias("total_revenue_millions"),
             mean_of(rated, 2, 6, scale=1).alias("avg_rating"))
    )


def actor_director_collaborations(spark: SparkSession, folder: str, min_films: int = 2) -> DataFrame:
    """(actor, director) pairs sharing at least ``min_films`` distinct films.

    Each film's cast is joined only to that film's few directors, so the
    join grows with cast size times directors, never cast size squared.
    """
    credits = read_table(spark, folder, "credits")
    actors = people_ops.cast_rows(credits).select("movie_id", "actor_name").distinct()
    directors = people_ops.director_credits(credits)
    return (
        actors.join(directors, "movie_id")
        .groupBy("actor_name", "director_name")
        .agg(F.count("*").alias("films"))
        .where(F.col("films") >= min_films)
    )


def crew_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Crew credits, films and distinct people per job title (exact text).

    Copies of a credits row must count once while an element repeated inside
    one list counts each time, so elements are keyed by their list position
    and de-duplicated on (movie_id, position, name, job) -- narrow rows,
    never the raw JSON.
    """
    credits = read_table(spark, folder, "credits")
    elements = (
        credits.select("movie_id", F.posexplode(parse_list("crew_raw", CREW_ELEMENT, "crew_raw")))
        .select("movie_id", "pos", F.col("col")["name"].alias("name"), F.col("col")["job"].alias("job"))
        .distinct()
    )
    return elements.groupBy("job").agg(
        F.count("*").alias("credits"),
        F.count_distinct("movie_id").alias("films"),
        F.count_distinct("name").alias("people"))
