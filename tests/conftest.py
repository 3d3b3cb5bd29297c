"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import types as T

from marquee.schemas import CREDITS_CSV_SCHEMA, MOVIE_COLUMNS, MOVIES_CSV_SCHEMA
from marquee.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "marquee-tests",
                            {"spark.sql.shuffle.partitions": "4",
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the test data")
    return str(odd)


@pytest.fixture
def table_folder(spark, tmp_path):
    """Write small hand-made tables into a fresh folder and return it."""
    def make(**tables):
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make


MOVIES_SCHEMA = T.StructType([MOVIES_CSV_SCHEMA[c] for c in MOVIE_COLUMNS])

CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.DecimalType(6, 1)),
    T.StructField("release_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("vote_average", T.DecimalType(3, 1)),
    T.StructField("vote_count", T.IntegerType()),
    T.StructField("popularity", T.DoubleType()),
])


def rows_df(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture
def movies_of(spark):
    def make(rows):
        base = {"title": "untitled", "genres_raw": "[]"}
        return rows_df(spark, MOVIES_SCHEMA, [{**base, **r} for r in rows])
    return make


@pytest.fixture
def credits_of(spark):
    def make(rows):
        base = {"title": "untitled", "cast_raw": "[]", "crew_raw": "[]"}
        return rows_df(spark, CREDITS_CSV_SCHEMA, [{**base, **r} for r in rows])
    return make


@pytest.fixture
def changes_of(spark):
    def make(rows):
        return rows_df(spark, CHANGES_SCHEMA, rows)
    return make
