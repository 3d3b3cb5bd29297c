"""Parquet tables in a folder, one sub-folder (or file) per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or return None when the folder holds no such table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return read_table(spark, folder, name)


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` below ``folder`` and return its path."""
    path = table_path(folder, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def complete_versions(spark: SparkSession, path: str, key: str) -> list[int]:
    """Numbers of the folders ``key=<number>`` below ``path`` that a finished job wrote, ascending."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(conf)
    if not files.exists(root):
        return []
    found = [status.getPath() for status in files.listStatus(root) if status.getPath().getName().startswith(f"{key}=")]
    return sorted(int(folder.getName().split("=")[1]) for folder in found
                  if files.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))
