"""Advanced reports: rankings, running totals, shares and people statistics.

Window functions are partitioned wherever the result allows it:

* ranks within a genre filter on ``rank <= n``, which Spark turns into a
  per-partition group limit before the shuffle;
* percentiles and deciles over all films use the count-based positions of
  :mod:`marquee.operators.ranking` instead of one single-partition window;
* windows over years run on the per-year aggregate, one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.decimals import exact_sum, mean_of, rounded_ratio, scaled_to, unscaled
from marquee.operators.joins import bounded_broadcast
from marquee.operators.people import cast_rows, director_rows
from marquee.operators.ranking import ntile_of, percent_rank_of, positions, value_counts
from marquee.plans.catalog import Catalog

MILLION = 1_000_000
BILLION = 1_000_000_000


def _ranked_in_genre(cat: Catalog, max_rank: int) -> DataFrame:
    rows = cat.genre_rows("movie_id", "title", "revenue").where(F.col("revenue") > 0)
    w = Window.partitionBy("genre_name").orderBy(F.col("revenue").desc())
    return (
        rows.withColumn("rank_in_genre", F.rank().over(w))
        .where(F.col("rank_in_genre") <= max_rank)
        .select("genre_name", "movie_id", "title",
                scaled_to("revenue", MILLION, 1, 20).alias("revenue_millions"),
                "rank_in_genre")
    )


def revenue_rank_in_genre(spark: SparkSession, folder: str, n: int = 40) -> DataFrame:
    """Revenue rank within each genre; the first n rows in genre-name order.

    The limit is global, so the alphabetically first genre can fill it.
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    return (
        _ranked_in_genre(cat, n)
        .orderBy("genre_name", "rank_in_genre", "movie_id")
        .limit(n)
    )


def top_revenue_per_genre(spark: SparkSession, folder: str, per_genre: int = 10) -> DataFrame:
    """Every film ranked ``per_genre`` or better by revenue in its genre (ties kept)."""
    cat = Catalog.read(spark, folder, with_credits=False)
    return _ranked_in_genre(cat, per_genre).orderBy("genre_name", "rank_in_genre", "movie_id")


def running_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue and its running total, in millions, rounded after summing."""
    movies = Catalog.read(spark, folder, with_credits=False).movies
    yearly = (
        movies.where(F.col("release_date").isNotNull() & (F.col("revenue") > 0))
        .groupBy(F.year("release_date").alias("year"))
        .agg(exact_sum("revenue").alias("total"))
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        yearly.withColumn("running", F.sum("total").over(running))
        .select("year",
                rounded_ratio(F.col("total"), F.lit(MILLION), 1, 24).alias("yearly_revenue_millions"),
                rounded_ratio(F.col("running"), F.lit(MILLION), 1, 24).alias("running_total_millions"))
        .orderBy("year")
    )


def _rating_set(cat: Catalog, votes_over: int) -> DataFrame:
    return cat.movies.where(F.col("vote_count") > votes_over).select(
        "movie_id", "title", "vote_average", "vote_count")


def _with_percentile_and_decile(df: DataFrame) -> DataFrame:
    return df.select(
        "movie_id", "title", "vote_average", "vote_count",
        percent_rank_of(F.col("below"), F.col("n"), 1, 4).alias("rating_percentile"),
        ntile_of(F.col("position"), F.col("n"), 10).alias("decile"))


def rating_percentiles(spark: SparkSession, folder: str, votes_over: int = 500,
                       n: int = 20) -> DataFrame:
    """Percentile and decile of rating among well-voted films; the n best rated.

    Only the n shown rows need a position: they are taken with a top-k, and
    each one's position is the rows rated lower plus its place among the
    shown rows of the same rating (the shown rows of a rating are always the
    ones with the smallest movie_id).
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    films = _rating_set(cat, votes_over)
    counts = bounded_broadcast(
        value_counts(films, "vote_average").select(
            F.col("vote_average").alias("_value"), "below", "n"))
    top = films.orderBy(F.col("vote_average").desc_nulls_first(), F.col("movie_id").asc()).limit(n)
    same_rating = Window.partitionBy("vote_average").orderBy("movie_id")
    shown = (
        top.join(counts, top["vote_average"].eqNullSafe(counts["_value"]))
        .withColumn("position", F.col("below") + F.row_number().over(same_rating))
    )
    return _with_percentile_and_decile(shown).orderBy(
        F.col("vote_average").desc_nulls_first(), F.col("movie_id").asc())


def rating_deciles_all(spark: SparkSession, folder: str, votes_over: int = 500) -> DataFrame:
    """Percentile and decile of rating for every film with more than ``votes_over`` votes."""
    cat = Catalog.read(spark, folder, with_credits=False)
    return _with_percentile_and_decile(
        positions(_rating_set(cat, votes_over), "vote_average", "movie_id"))


def _director_films(cat: Catalog, movie_filter) -> DataFrame:
    films = cat.movies.where(movie_filter).select("movie_id", "roi", "vote_average", "revenue")
    return director_rows(cat.credits).join(films, "movie_id")


def director_roi(spark: SparkSession, folder: str, min_films: int = 3, n: int = 15) -> DataFrame:
    """Directors with at least ``min_films`` credited films with an roi, by mean roi."""
    cat = Catalog.read(spark, folder)
    return (
        _director_films(cat, F.col("roi").isNotNull())
        .groupBy("director_name")
        .agg(F.count("*").alias("total_films"),
             mean_of("roi", 2, 16, scale=4).alias("avg_roi"),
             mean_of("vote_average", 2, 6, scale=1).alias("avg_rating"),
             rounded_ratio(exact_sum("revenue"), F.lit(MILLION), 1, 24).alias("total_revenue_millions"))
        .where(F.col("total_films") >= min_films)
        .orderBy(F.col("avg_roi").desc_nulls_first(), F.col("director_name").asc())
        .limit(n)
    )


def genre_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's revenue in billions and its share of the summed genre revenue.

    A film counts once per genre in the grand total.  The total is a window
    over the per-genre aggregate, which has one row per genre.
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    per_genre = (
        cat.genre_rows("movie_id", "revenue").where(F.col("revenue") > 0)
        .groupBy("genre_name").agg(exact_sum("revenue").alias("total"))
    )
    return (
        per_genre.withColumn("grand", F.sum("total").over(Window.partitionBy()))
        .select("genre_name",
                rounded_ratio(F.col("total"), F.lit(BILLION), 2, 24).alias("revenue_billions"),
                rounded_ratio(F.col("total") * 100, F.col("grand"), 2, 7).alias("revenue_share_pct"))
        .orderBy(F.col("revenue_billions").desc_nulls_first(), F.col("genre_name").asc())
    )


def above_genre_roi(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """Film-genre rows whose roi most exceeds the genre's mean roi.

    The comparison with the unrounded mean S / c is made exactly as
    roi * c > S.  Per-genre sums are a small aggregate, broadcast back.
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    rows = cat.genre_rows("movie_id", "title", "roi").where(F.col("roi").isNotNull())
    stats = bounded_broadcast(
        rows.groupBy("genre_id").agg(F.sum("roi").alias("roi_sum"), F.count("*").alias("films")))
    scaled_gap = unscaled(F.col("roi") * F.col("films").cast("decimal(20,0)") - F.col("roi_sum"), 4)
    films_scaled = F.col("films") * 10_000
    return (
        rows.join(stats, "genre_id")
        .where(F.col("roi") * F.col("films").cast("decimal(20,0)") > F.col("roi_sum"))
        .select("movie_id", "title", "genre_name", "roi",
                rounded_ratio(unscaled("roi_sum", 4), films_scaled, 2, 16).alias("genre_avg_roi"),
                rounded_ratio(scaled_gap, films_scaled, 2, 16).alias("roi_above_average"),
                "genre_id")
        .orderBy(F.col("roi_above_average").desc(), "movie_id", "genre_id")
        .limit(n)
        .drop("genre_id")
    )


def yoy_revenue_growth(spark: SparkSession, folder: str, first_year: int = 1990,
                       last_year: int = 2016) -> DataFrame:
    """Year-over-year change of yearly revenue, on the rounded millions.

    The year range is written as a date range so that it reaches the scan.
    """
    movies = Catalog.read(spark, folder, with_credits=False).movies
    yearly = (
        movies.where((F.col("release_date") >= F.lit(f"{first_year}-01-01").cast("date"))
                     & (F.col("release_date") < F.lit(f"{last_year + 1}-01-01").cast("date"))
                     & (F.col("revenue") > 0))
        .groupBy(F.year("release_date").alias("yr"))
        .agg(rounded_ratio(exact_sum("revenue"), F.lit(MILLION), 1, 24).alias("revenue_millions"))
    )
    prev = F.lag("revenue_millions").over(Window.orderBy("yr"))
    with_prev = yearly.withColumn("prev_year_revenue", prev)
    growth = rounded_ratio(
        unscaled(F.col("revenue_millions") - F.col("prev_year_revenue"), 1) * 100,
        unscaled("prev_year_revenue", 1), 1, 24)
    return with_prev.withColumn("yoy_growth_pct", growth).orderBy("yr")


def top_actors(spark: SparkSession, folder: str, billing_below: int = 3, min_films: int = 5,
               n: int = 15) -> DataFrame:
    """Top-billed actors on earning films, ranked by total revenue."""
    cat = Catalog.read(spark, folder)
    billed = cast_rows(cat.credits).where(F.col("billing_order") < billing_below)
    films = cat.movies.where(F.col("revenue") > 0).select("movie_id", "revenue")
    return (
        billed.join(films, "movie_id")
        .groupBy("actor_name")
        .agg(F.count("*").alias("total_films"),
             rounded_ratio(exact_sum("revenue"), F.lit(MILLION), 1, 24).alias("total_revenue_millions"),
             mean_of("revenue", 1, 24, divisor=MILLION).alias("avg_revenue_millions"))
        .where(F.col("total_films") >= min_films)
        .orderBy(F.col("total_revenue_millions").desc_nulls_first(), F.col("actor_name").asc())
        .limit(n)
    )
