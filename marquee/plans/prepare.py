"""Preparing the catalogue: load, audit, clean, derive, normalise genres, verify.

``setup_and_clean_catalog`` is the whole preparation job.  It writes a
prepared catalogue folder that every report can read directly:

* ``movies``            -- the 20 export columns plus roi and profit;
* ``credits``           -- unchanged;
* ``genres``            -- genre lookup (existing ids keep their rows);
* ``movie_genres``      -- film-genre bridge (existing pairs kept);
* ``movie_genre_facts`` -- the denormalised film-by-genre fact table;
* ``audits/<name>``     -- the load audits (before cleaning) and the
  verification reports (after).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.operators import genres as genre_ops
from marquee.operators.joins import bounded_broadcast
from marquee.plans import quality
from marquee.schemas import MOVIE_COLUMNS
from marquee.sources.csv_exports import load_credits_csv as read_credits_csv
from marquee.sources.csv_exports import load_movies_csv as read_movies_csv
from marquee.sources.scratch import new_run_folder
from marquee.sources.sinks import insert_new_keys
from marquee.sources.tables import read_optional, read_table, table_path, write_table

FACT_COLUMNS = ["movie_id", "genre_id", "genre_name", "title", "budget", "revenue", "roi",
                "profit", "vote_average", "vote_count", "release_date"]


def clean_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Film rows with missing overview, tagline and homepage replaced by ''."""
    return cleaning.clean_movies(read_table(spark, folder, "movies")).select(*MOVIE_COLUMNS)


def derive_roi_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Each film row's return multiple and profit (null unless budget and revenue > 0)."""
    return cleaning.derive_roi_profit(read_table(spark, folder, "movies")).select(
        "movie_id", "budget", "revenue", "roi", "profit")


def build_genres(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The genre lookup, inserted into ``out``/genres keeping existing ids."""
    genres = genre_ops.build_genres(read_table(spark, folder, "movies"))
    out = out or new_run_folder(spark, "genres")
    insert_new_keys(spark, genres, out, "genres", ["genre_id"])
    return read_table(spark, out, "genres")


def build_movie_genres(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The film-genre bridge, inserted into ``out``/movie_genres keeping existing pairs."""
    bridge = genre_ops.build_movie_genres(read_table(spark, folder, "movies"))
    out = out or new_run_folder(spark, "movie-genres")
    insert_new_keys(spark, bridge, out, "movie_genres", ["movie_id", "genre_id"])
    return read_table(spark, out, "movie_genres")


def genre_facts(prepared: DataFrame, genres: DataFrame) -> DataFrame:
    """Film rows (repeats kept) times distinct genres, with the report columns."""
    cols = [c for c in FACT_COLUMNS if c not in ("genre_id", "genre_name")]
    return genre_ops.genre_rows(prepared, genres, "genres_raw", *cols).select(*FACT_COLUMNS)


def movie_genre_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The denormalised film-by-genre fact table the genre reports read."""
    raw = read_table(spark, folder, "movies")
    facts = genre_facts(cleaning.prepare_movies(raw), genre_ops.build_genres(raw))
    out = out or new_run_folder(spark, "genre-facts")
    write_table(facts, out, "movie_genre_facts")
    return read_table(spark, out, "movie_genre_facts")


def append_genres_idempotent(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the genre and bridge inserts twice into empty targets; the second adds nothing."""
    out = out or new_run_folder(spark, "append-genres")
    movies = read_table(spark, folder, "movies")
    targets = [("genres", genre_ops.build_genres(movies), ["genre_id"]),
               ("movie_genres", genre_ops.build_movie_genres(movies), ["movie_id", "genre_id"])]
    rows = []
    for name, df, keys in targets:
        first = insert_new_keys(spark, df, out, name, keys)
        second = insert_new_keys(spark, df, out, name, keys)
        final = read_table(spark, out, name).count()
        rows.append((name, first, second, final))
    return spark.createDataFrame(
        rows, "target string, first_run_rows bigint, second_run_rows bigint, final_rows bigint")


def _dedupe_one(df: DataFrame, table: str):
    """Manifest, kept and quarantined rows of a table.

    Only rows whose id occurs more than once are compared in full; the others pass
    straight through, so that the long JSON texts are not shuffled to find copies.
    """
    counts = df.groupBy("movie_id").agg(F.count("*").alias("input_rows"))
    repeated = bounded_broadcast(counts.where("input_rows > 1").select(F.col("movie_id").alias("repeated_id")))
    same_id = F.col("movie_id").eqNullSafe(F.col("repeated_id"))
    copies = df.join(repeated, same_id, "left_semi")
    variants = copies.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    outcomes = bounded_broadcast(variants.groupBy("movie_id").agg(F.count("*").alias("distinct_rows"))
                                 .select(F.col("movie_id").alias("repeated_id"), "distinct_rows"))
    manifest = (
        counts.join(outcomes, same_id, "left")
        .withColumn("distinct_rows", F.coalesce("distinct_rows", F.lit(1).cast("bigint")))
        .select(F.lit(table).alias("table_name"), "movie_id", "input_rows", "distinct_rows",
                F.when(F.col("distinct_rows") == 1, "kept").otherwise("quarantined").alias("outcome"))
    )
    differing = outcomes.where("distinct_rows > 1")
    kept = df.join(repeated, same_id, "left_anti").unionByName(
        variants.join(differing, same_id, "left_anti").select(*df.columns))
    quarantined = copies.join(differing, same_id, "left_semi")
    return manifest, kept, quarantined


def deduplicate_raw_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one row per film id for movies and credits; quarantine ids whose copies differ.

    Whole-row copies collapse to one row.  An id left with two or more
    different rows is quarantined with all its rows.  The written folder
    holds ``movies``, ``credits`` and ``quarantine`` (rows as JSON text with
    their table name); the returned manifest has one row per table and id.
    A rerun on the same inputs overwrites the same tables with the same rows.
    """
    out = out or new_run_folder(spark, "dedupe")
    manifests = []
    quarantine = None
    for table in ("movies", "credits"):
        manifest, kept, quarantined = _dedupe_one(read_table(spark, folder, table), table)
        write_table(kept, out, table)
        q = quarantined.select(F.lit(table).alias("table_name"), "movie_id",
                               F.to_json(F.struct(*quarantined.columns)).alias("row_json"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
        manifests.append(manifest)
    write_table(quarantine, out, "quarantine")
    write_table(manifests[0].unionByName(manifests[1]), out, "dedupe_manifest")
    return read_table(spark, out, "dedupe_manifest")


def load_movies_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load catalogue export CSV files into a typed Parquet table; return it."""
    out = out or new_run_folder(spark, "load-movies")
    write_table(read_movies_csv(spark, path), out, "movies")
    return read_table(spark, out, "movies")


def load_credits_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load credits export CSV files into a Parquet table; return it."""
    out = out or new_run_folder(spark, "load-credits")
    write_table(read_credits_csv(spark, path), out, "credits")
    return read_table(spark, out, "credits")


def _read_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Raw exports from ``folder``: Parquet tables, or CSV exports (movies.csv, credits.csv)."""
    movies = read_optional(spark, folder, "movies")
    credits = read_optional(spark, folder, "credits")
    if movies is None:
        movies = read_movies_csv(spark, f"{folder.rstrip('/')}/movies.csv")
    if credits is None:
        credits = read_credits_csv(spark, f"{folder.rstrip('/')}/credits.csv")
    return movies.select(*MOVIE_COLUMNS), credits.select("movie_id", "title", "cast_raw", "crew_raw")


def prepare_catalog(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Run the preparation steps, writing the prepared catalogue to ``out``.

    Returns the audit and verification reports (also written under
    ``out``/audits).  Genre and bridge inserts keep existing keys, so a rerun
    into the same folder adds no genre or bridge rows.
    """
    movies, credits = _read_exports(spark, folder)
    # Audits run on the raw rows, before text is filled.
    audits = {
        "table_row_counts": movies.agg(F.count("*").alias("row_count")).select(
            F.lit("movies").alias("table_name"), "row_count").unionAll(
            credits.agg(F.count("*").alias("row_count")).select(F.lit("credits"), "row_count")),
        "null_zero_audit": quality.null_zero_audit_of(movies),
    }
    for name, df in audits.items():
        write_table(df, f"{out}/audits", name)
    # The raw exports are written once as the catalogue's own copy, which the
    # later steps read, so that CSV is parsed a single time.
    # Rows are sorted by release date inside each file, so Parquet row-group
    # statistics let the date-range reports skip most of the table.
    write_table(cleaning.prepare_movies(movies).sortWithinPartitions("release_date"), out, "movies")
    write_table(credits, out, "credits")
    prepared = read_table(spark, out, "movies")
    insert_new_keys(spark, genre_ops.build_genres(prepared), out, "genres", ["genre_id"])
    insert_new_keys(spark, genre_ops.build_movie_genres(prepared), out, "movie_genres",
                    ["movie_id", "genre_id"])
    genres = bounded_broadcast(read_table(spark, out, "genres"))
    write_table(genre_facts(prepared, genres).sortWithinPartitions("genre_id", "release_date"),
                out, "movie_genre_facts")
    verification = {
        "list_genres": quality.list_genres(spark, out),
        "count_genre_mappings": read_table(spark, out, "movie_genres").agg(
            F.count("*").alias("total_mappings")),
        "roi_spot_check": quality.roi_spot_check(spark, out),
        "derived_coverage": quality.derived_coverage(spark, out),
    }
    for name, df in verification.items():
        write_table(df, f"{out}/audits", name)
    return {name: read_table(spark, f"{out}/audits", name) for name in {**audits, **verification}}


def setup_and_clean_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole preparation job; returns the prepared movies table it wrote."""
    out = out or new_run_folder(spark, "catalog")
    prepare_catalog(spark, folder, out)
    return read_table(spark, out, "movies")


def prepared_paths(out: str) -> dict[str, str]:
    """Paths of the tables a prepared catalogue folder holds."""
    return {name: table_path(out, name)
            for name in ("movies", "credits", "genres", "movie_genres", "movie_genre_facts")}
