"""Cleaning the catalogue and deriving return multiple and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.decimals import rounded_ratio
from marquee.schemas import MOVIE_COLUMNS

TEXT_FILLED = ["overview", "tagline", "homepage"]


def clean_movies(movies: DataFrame) -> DataFrame:
    """Missing overview, tagline and homepage become '' and runtime is decimal(6,1).

    Other columns, and empty or blank strings, are left unchanged.
    """
    out = movies.fillna("", subset=TEXT_FILLED)
    out = out.withColumn("runtime", F.col("runtime").cast("decimal(6,1)"))
    return out.select(*MOVIE_COLUMNS, *[c for c in out.columns if c not in MOVIE_COLUMNS])


def roi_profit_columns(budget="budget", revenue="revenue"):
    """(roi, profit) expressions; both null unless budget > 0 and revenue > 0.

    roi is the return multiple revenue / budget rounded half away from zero
    to four places (1 is break-even); a multiple of 10**8 or more does not
    fit decimal(12,4) and fails the job rather than turning into null.
    """
    b, r = F.col(budget), F.col(revenue)
    usable = (b > 0) & (r > 0)
    roi = F.when(usable, rounded_ratio(r, b, 4, 12)).cast("decimal(12,4)")
    profit = F.when(usable, r - b).cast("bigint")
    return roi, profit


def derive_roi_profit(movies: DataFrame) -> DataFrame:
    """Add roi and profit to every film row."""
    roi, profit = roi_profit_columns()
    return movies.withColumn("roi", roi).withColumn("profit", profit)


def prepare_movies(movies: DataFrame) -> DataFrame:
    """The prepared catalogue: cleaned text, 20 columns, then roi and profit."""
    return derive_roi_profit(clean_movies(movies).select(*MOVIE_COLUMNS))
