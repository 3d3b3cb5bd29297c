"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that dates and hours of change events
# are calendar values, and adaptive execution so that small aggregated sides
# are broadcast and skewed partitions split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    writes below this folder, so it must be on storage every executor sees.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "checkpoint folder")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Make the marquee package importable in Python workers (as --py-files does).

    Jobs with Arrow-batched Python steps call this once per session; the
    package is zipped and registered with ``SparkContext.addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    if spark.conf.get("spark.marquee.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="marquee-pyfiles-"), "marquee.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("spark.marquee.shipped", "true")
