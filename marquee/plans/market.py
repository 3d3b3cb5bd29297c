"""Planning reports: how crowded an opening was, the box office by all its dimensions, and studios' shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import decade
from marquee.functions.decimals import exact_sum, rounded_ratio, unscaled
from marquee.functions.json_lists import parse_list
from marquee.operators.cleaning import derive_roi_profit
from marquee.operators.genres import build_genres, genre_ids
from marquee.operators.joins import lookup_join
from marquee.schemas import COMPANY_ELEMENT, COUNTRY_ELEMENT
from marquee.sources.tables import read_table

MILLION = 1_000_000


def _earned(revenue: str = "revenue") -> Column:
    return F.when(F.col(revenue) > 0, F.col(revenue)).otherwise(0)


def release_competition(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """How many films of the same genre, and with what budgets, opened within ``days`` of each film.

    Rivals are never listed: the films of each genre and day are added up, a window
    over those daily sums gives the totals around a day, and the film itself is taken off.
    """
    movies = read_table(spark, folder, "movies").where("release_date is not null")
    entries = movies.select("movie_id", "release_date", F.when(F.col("budget") > 0, F.col("budget")).otherwise(0).alias("budget"),
                            F.explode(genre_ids(movies)).alias("genre_id")).dropDuplicates(["movie_id", "genre_id"])
    daily = entries.groupBy("genre_id", "release_date").agg(F.count("*").alias("films"), exact_sum("budget").alias("budgets"))
    around = Window.partitionBy("genre_id").orderBy(F.unix_date("release_date")).rangeBetween(-days, days)
    crowd = daily.select("genre_id", "release_date", F.sum("films").over(around).alias("films"),
                         F.sum("budgets").over(around).alias("budgets"))
    return entries.join(crowd, ["genre_id", "release_date"]).select(
        "movie_id", "genre_id", "release_date", (F.col("films") - 1).alias("rivals"),
        rounded_ratio(F.col("budgets") - F.col("budget"), F.lit(MILLION), 1, 24).alias("rival_budget_millions"))


def box_office_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Films, revenue and mean return for every combination of decade, country and genre, and all subtotals.

    A null dimension stands for all its values.  Films alike in all three dimensions
    are added up first.  Each such pattern then counts once in every cell that its
    values reach, so a film with several countries or genres counts once in any subtotal.
    """
    movies = derive_roi_profit(read_table(spark, folder, "movies"))
    countries = F.transform(parse_list("production_countries_raw", COUNTRY_ELEMENT, "production_countries_raw"),
                            lambda e: e["iso_3166_1"])
    rows = movies.select("movie_id", decade("release_date").alias("decade"), _earned().alias("revenue"), "roi",
                         F.array_sort(F.array_distinct(F.array_compact(F.coalesce(countries, F.array())))).alias("countries"),
                         F.explode_outer(genre_ids(movies)).alias("genre_id"))
    films = lookup_join(rows, build_genres(movies), "genre_id", "left").groupBy("movie_id").agg(
        *[F.any_value(c).alias(c) for c in ("decade", "revenue", "roi", "countries")],
        F.array_sort(F.collect_set("genre_name")).alias("genres"))
    patterns = films.groupBy("decade", "countries", "genres").agg(
        F.count("*").alias("films"), exact_sum("revenue").alias("revenue"), F.sum("roi").alias("roi"),
        F.count("roi").alias("with_roi"))

    def or_all(values: Column) -> Column:
        return F.explode(F.concat(F.array(F.lit(None)), values))

    cells = (patterns.withColumn("decade", or_all(F.array_compact(F.array("decade"))))
             .withColumn("country", or_all(F.col("countries"))).withColumn("genre_name", or_all(F.col("genres"))))
    return cells.groupBy("decade", "country", "genre_name").agg(
        F.sum("films").alias("films"), rounded_ratio(F.sum("revenue"), F.lit(MILLION), 1, 24).alias("revenue_millions"),
        rounded_ratio(unscaled(F.sum("roi"), 4), F.sum("with_roi") * 10_000, 2, 16).alias("avg_roi"))


def studio_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each production company's films, revenue, share and rank per release year.

    A film's revenue counts in full for each of its companies, so shares are of the
    summed company revenue.  Elements without an id are skipped.
    """
    movies = read_table(spark, folder, "movies")
    companies = movies.select(
        "movie_id", "revenue", F.year("release_date").alias("release_year"),
        F.explode(parse_list("production_companies_raw", COMPANY_ELEMENT, "production_companies_raw")).alias("e")).select(
        "movie_id", "revenue", "release_year", F.col("e")["id"].cast("bigint").alias("company_id"),
        F.col("e")["name"].alias("company_name")).where("company_id is not null")
    names = companies.groupBy("company_id").agg(F.min("company_name").alias("company_name"))
    yearly = (companies.where("revenue > 0 and release_year is not null").drop("company_name")
              .dropDuplicates(["movie_id", "company_id"]).groupBy("company_id", "release_year")
              .agg(F.count("*").alias("films"), exact_sum("revenue").alias("revenue")))
    year = Window.partitionBy("release_year")  # one row per company of a year
    return (yearly.withColumn("total", F.sum("revenue").over(year))
            .withColumn("rank_in_year", F.rank().over(year.orderBy(F.col("revenue").desc()))).join(names, "company_id")
            .select("company_id", "release_year", "company_name", "films",
                    rounded_ratio(F.col("revenue"), F.lit(MILLION), 1, 24).alias("revenue_millions"),
                    rounded_ratio(F.col("revenue") * 100, F.col("total"), 2, 7).alias("share_pct"), "rank_in_year"))
