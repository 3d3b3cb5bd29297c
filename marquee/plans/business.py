"""Business reports: budget bands, reliable directors, seasons, rating bands, decades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import decade, month_label
from marquee.functions.decimals import exact_sum, mean_of, rounded_ratio, scaled_to
from marquee.operators.people import director_rows
from marquee.operators.ranking import ntile_of, positions
from marquee.plans.catalog import Catalog

MILLION = 1_000_000


def mid_budget_genre_roi(spark: SparkSession, folder: str, budget_from: int = 50_000_000,
                         budget_to: int = 150_000_000, min_films: int = 5) -> DataFrame:
    """Genres with the best mean roi among films budgeted inside a band."""
    cat = Catalog.read(spark, folder, with_credits=False)
    rows = cat.genre_rows("movie_id", "budget", "roi", "profit", "vote_average").where(
        F.col("budget").between(budget_from, budget_to) & F.col("roi").isNotNull())
    return (
        rows.groupBy("genre_name")
        .agg(F.count("*").alias("films_in_range"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"),
             mean_of("profit", 1, 24, divisor=MILLION).alias("avg_profit_millions"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"))
        .where(F.col("films_in_range") >= min_films)
        .orderBy(F.col("avg_roi").desc_nulls_first(), F.col("genre_name").asc())
    )


def reliable_directors(spark: SparkSession, folder: str, votes_over: int = 200,
                       min_films: int = 3, roi_over: int = 2, rating_over: int = 7,
                       n: int = 10) -> DataFrame:
    """Directors of well-voted films whose unrounded mean roi and rating clear a bar.

    ``mean > x`` is tested exactly as ``sum > x * count``, so a mean of
    exactly 2 or 7 fails.
    """
    cat = Catalog.read(spark, folder)
    films = cat.movies.where(F.col("roi").isNotNull() & (F.col("vote_count") > votes_over)).select(
        "movie_id", "roi", "vote_average", "revenue")
    stats = (
        director_rows(cat.credits).join(films, "movie_id")
        .groupBy("director_name")
        .agg(F.count("*").alias("total_films"),
             F.sum("roi").alias("roi_sum"), F.count("roi").alias("roi_n"),
             F.sum("vote_average").alias("rating_sum"), F.count("vote_average").alias("rating_n"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"),
             rounded_ratio(exact_sum("revenue"), F.lit(MILLION), 1, 24).alias("career_revenue_millions"))
    )
    return (
        stats.where((F.col("total_films") >= min_films)
                    & (F.col("roi_sum") > F.col("roi_n").cast("decimal(20,0)") * roi_over)
                    & (F.col("rating_sum") > F.col("rating_n").cast("decimal(20,0)") * rating_over))
        .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("director_name").asc())
        .limit(n)
        .select("director_name", "total_films", "avg_rating", "avg_roi", "career_revenue_millions")
    )


def release_month_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean revenue, roi and rating by calendar month of release, pooling all years."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.where(F.col("release_date").isNotNull() & F.col("roi").isNotNull())
        .groupBy(month_label("release_date").alias("release_month"))
        .agg(F.count("*").alias("total_releases"),
             mean_of("revenue", 1, 24, divisor=MILLION).alias("avg_revenue_millions"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"))
        .orderBy("release_month")
    )


def rating_band_comparison(spark: SparkSession, folder: str, votes_over: int = 200) -> DataFrame:
    """Top and bottom rating deciles of well-voted films compared on budget and runtime."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    films = movies.where((F.col("vote_count") > votes_over) & (F.col("budget") > 0)
                         & (F.col("runtime") > 0)).select(
        "movie_id", "vote_average", "budget", "runtime")
    ranked = positions(films, "vote_average", "movie_id").withColumn(
        "decile", ntile_of(F.col("position"), F.col("n"), 10))
    return (
        ranked.where(F.col("decile").isin(1, 10))
        .groupBy("decile")
        .agg(F.count("*").alias("total_films"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"),
             mean_of("budget", 1, 24, divisor=MILLION).alias("avg_budget_millions"),
             mean_of("runtime", 1, 10, scale=1).alias("avg_runtime_mins"))
        .orderBy(F.col("decile").desc())
        .select(F.when(F.col("decile") == 10, "Top 10%").otherwise("Bottom 10%").alias("rating_band"),
                "total_films", "avg_rating", "avg_budget_millions", "avg_runtime_mins")
    )


def hidden_gems(spark: SparkSession, folder: str, budget_from: int = MILLION,
                budget_to: int = 10 * MILLION, roi_over: int = 10, rating_over: str = "6.5",
                n: int = 15) -> DataFrame:
    """Low-budget films with a high roi and rating, listed per genre (n film-genre rows)."""
    cat = Catalog.read(spark, folder, with_credits=False)
    rows = cat.genre_rows("movie_id", "title", "release_date", "budget", "revenue", "roi",
                          "vote_average").where(
        F.col("budget").between(budget_from, budget_to) & (F.col("roi") > roi_over)
        & (F.col("vote_average") > F.lit(rating_over).cast("decimal(3,1)")))
    return (
        rows.orderBy(F.col("roi").desc(), "movie_id", "genre_id")
        .limit(n)
        .select("movie_id", "title", F.year("release_date").alias("year"),
                scaled_to("budget", MILLION, 2, 20).alias("budget_millions"),
                scaled_to("revenue", MILLION, 1, 20).alias("revenue_millions"),
                "roi", "vote_average", "genre_name")
    )


def decade_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Film count and mean revenue, budget, rating and roi per decade (no inflation adjustment)."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    return (
        movies.where(F.col("release_date").isNotNull() & (F.col("revenue") > 0)
                     & (F.col("budget") > 0))
        .groupBy(decade("release_date").alias("decade"))
        .agg(F.count("*").alias("total_films"),
             mean_of("revenue", 1, 24, divisor=MILLION).alias("avg_revenue_millions"),
             mean_of("budget", 1, 24, divisor=MILLION).alias("avg_budget_millions"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"))
        .orderBy("decade")
    )


BUDGET_BANDS = [  # lower bound (inclusive) and label of each budget band, in currency units
    (1, "under 1M"),
    (1_000_000, "1M-10M"),
    (10_000_000, "10M-50M"),
    (50_000_000, "50M-150M"),
    (150_000_001, "over 150M"),
]


def budget_band_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Mean return multiple, profit and rating per budget band, for sizing the next film.

    Films with both budget and revenue known are placed in bands by budget
    (the 50M-150M band matches the mid-budget genre report's range);
    loss_share_pct is the share of the band's films that lost money.
    """
    movies = Catalog.read(spark, folder, with_credits=False).movies
    band = None
    for lower, label in reversed(BUDGET_BANDS):
        band = (F.when(F.col("budget") >= lower, F.lit(label)) if band is None
                else band.when(F.col("budget") >= lower, F.lit(label)))
    order = None
    for i, (lower, _) in enumerate(reversed(BUDGET_BANDS)):
        order = (F.when(F.col("budget") >= lower, F.lit(len(BUDGET_BANDS) - i)) if order is None
                 else order.when(F.col("budget") >= lower, F.lit(len(BUDGET_BANDS) - i)))
    return (
        movies.where(F.col("roi").isNotNull())
        .groupBy(order.alias("band_order"), band.alias("budget_band"))
        .agg(F.count("*").alias("films"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"),
             mean_of("profit", 1, 24, divisor=MILLION).alias("avg_profit_millions"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"),
             rounded_ratio(F.count_if(F.col("profit") < 0) * 100, F.count("*"), 2, 7).alias("loss_share_pct"))
        .orderBy("band_order")
        .select("budget_band", "films", "avg_roi", "avg_profit_millions", "avg_rating", "loss_share_pct")
    )
