"""Fixed schemas of the catalogue exports and of the JSON lists they hold."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the catalogue export, as the CSV files carry it.
MOVIES_CSV_COLUMNS = [
    ("budget", T.LongType()),
    ("genres_raw", T.StringType()),
    ("homepage", T.StringType()),
    ("movie_id", T.LongType()),
    ("keywords_raw", T.StringType()),
    ("original_language", T.StringType()),
    ("original_title", T.StringType()),
    ("overview", T.StringType()),
    ("popularity", T.DoubleType()),
    ("production_companies_raw", T.StringType()),
    ("production_countries_raw", T.StringType()),
    ("release_date", T.DateType()),
    ("revenue", T.LongType()),
    ("runtime", T.DecimalType(6, 1)),
    ("spoken_languages_raw", T.StringType()),
    ("status", T.StringType()),
    ("tagline", T.StringType()),
    ("title", T.StringType()),
    ("vote_average", T.DecimalType(3, 1)),
    ("vote_count", T.IntegerType()),
]
MOVIES_CSV_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MOVIES_CSV_COLUMNS])

# The 20 catalogue columns in table order (movie_id first).
MOVIE_COLUMNS = ["movie_id"] + [n for n, _ in MOVIES_CSV_COLUMNS if n != "movie_id"]

# The eight fields a change event may set.
CHANGE_FIELDS = ["budget", "revenue", "runtime", "release_date", "status",
                 "vote_average", "vote_count", "popularity"]

CREDITS_COLUMNS = ["movie_id", "title", "cast_raw", "crew_raw"]
CREDITS_CSV_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("cast_raw", T.StringType()),
    T.StructField("crew_raw", T.StringType()),
])

# JSON element schemas.  Every field is declared as a string so that a JSON
# number and a numeric string ("18") both arrive as text and are cast after.
GENRE_ELEMENT = "array<struct<id:string,name:string>>"
CAST_ELEMENT = "array<struct<name:string,order:string>>"
CREW_ELEMENT = "array<struct<name:string,job:string>>"
KEYWORD_ELEMENT = "array<struct<id:string>>"
COMPANY_ELEMENT = "array<struct<id:string,name:string>>"
COUNTRY_ELEMENT = "array<struct<iso_3166_1:string>>"
