"""Connected components of any graph given as an edge table.

The graph is rewritten by alternating "large star" and "small star" steps:
each node hands its neighbours to the smallest node it knows.  Components
keep their nodes throughout, long chains halve from round to round, and the
edge table never grows beyond the number of input edges, so a path of n
nodes needs about log n rounds instead of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.scratch import StagedTables


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v")))


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component, for edges (u, v) of one sortable type.

    Nulls and self-loops are ignored.  Returns (node, component) for every
    node but the smallest of each component, which labels itself; an edge
    table without edges gives no rows.
    """
    spark = edges.sparkSession
    tables = StagedTables(spark, "components")

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        table = tables.write(frame.distinct(), name)
        return table, table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    current, mark = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                        F.least("u", "v").alias("v")), "round-0")
    step = 0
    while True:
        following, new_mark = stored(_small_star(_large_star(current).distinct()), f"round-{step + 1}")
        tables.drop(f"round-{step}")
        step += 1
        if new_mark == mark:
            return following.select(F.col("u").alias("node"), F.col("v").alias("component"))
        current, mark = following, new_mark
