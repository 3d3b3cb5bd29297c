"""Run folders for jobs that write intermediate or output tables.

A job that is given no output folder writes below the shared folder the
cluster names for checkpoints (``spark.checkpoint.dir``), falling back to
the SQL warehouse folder, each run in a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: <shared root>/marquee-runs/<job>-<uuid>."""
    return f"{shared_root(spark)}/marquee-runs/{job}-{uuid.uuid4().hex[:12]}"


_collected: ContextVar[list | None] = ContextVar("collected", default=None)


@contextmanager
def collecting(found: list[StagedTables]) -> Iterator[None]:
    """Add to ``found`` whatever tables jobs stage in this block.

    A job's result reads its staged tables until it is written.  Whoever writes it
    can then drop them with :meth:`StagedTables.drop_all`.
    """
    token = _collected.set(found)
    try:
        yield
    finally:
        _collected.reset(token)


class StagedTables:
    """Intermediate tables of one job, in a fresh shared folder of its own.

    ``write`` stores a frame as Parquet and returns it reread, which cuts the
    lineage: a lost executor costs only the tasks since the last table.
    ``drop`` removes a table this object wrote once a later one replaces it,
    so a job of many rounds does not fill the shared storage.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self.written: set[str] = set()
        if (found := _collected.get()) is not None:
            found.append(self)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def reread(self, model):
        """A fitted Spark ML model with nothing but its parameters and what it learned.

        Some models also keep a summary of their training, and with it the session.
        Tasks cannot be sent such a model once the session has observed a query.
        """
        model.save(f"{self.folder}/{model.uid}")
        self.written.add(model.uid)
        learned = type(model).load(f"{self.folder}/{model.uid}")
        self.drop(model.uid)
        return learned

    def drop(self, name: str) -> None:
        self.written.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all(self) -> None:
        for name in list(self.written):
            self.drop(name)
