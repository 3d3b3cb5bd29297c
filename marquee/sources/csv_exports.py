"""Loading the comma-separated catalogue exports.

The exports have a header row and bind columns by position.  Fields may hold
commas, doubled quotes, backslashes and line breaks, so records are parsed
with ``multiLine`` and ``"`` as the escape character.  An empty unquoted
field is null while a quoted empty field ("") is the empty string: the null
marker is set to a control character that never occurs in the data, which
leaves Spark's own empty-field rule (unquoted empty -> null) in charge.

A multi-line CSV file cannot be split between tasks, so many export files
load in parallel but one big file does not; convert to Parquet once, with
:func:`load_to_table`, and run everything else from the columnar copy.
Parsing is FAILFAST, and because Spark parses only the columns a query
reads, the load job writes every column so that any malformed record fails
the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import CREDITS_CSV_SCHEMA, MOVIES_CSV_SCHEMA
from marquee.sources.tables import write_table

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": "\u0001",
    "encoding": "UTF-8",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RECORDS_PER_FILE = 10_000


def load_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue export with its fixed 20-column schema, in file order."""
    return spark.read.options(**CSV_OPTIONS).schema(MOVIES_CSV_SCHEMA).csv(path)


def load_credits_csv(spark: SparkSession, path: str) -> DataFrame:
    """The credits export: movie_id, title, cast_raw, crew_raw (JSON kept as text)."""
    return spark.read.options(**CSV_OPTIONS).schema(CREDITS_CSV_SCHEMA).csv(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write rows in the export layout: header, doubled-quote escaping.

    Nulls are written as empty unquoted fields and empty strings as "", so
    the loaders above read back exactly what was written.  One task loads a
    whole file, so no file gets more than ``RECORDS_PER_FILE`` records.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def load_to_table(df: DataFrame, folder: str, name: str) -> str:
    """Persist a loaded export as Parquet; every column is parsed on the way."""
    return write_table(df, folder, name)
