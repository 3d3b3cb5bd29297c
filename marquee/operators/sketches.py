"""Bounded-memory summaries: heavy hitters by the Misra-Gries algorithm.

Each partition keeps at most ``counters`` names with lower-bound counts
(Misra & Gries, 1982; merged as in Agarwal et al., "Mergeable summaries",
2012).  A name's summed estimate is never above its true count and at most
N / (counters + 1) below it, where N is the number of items.  Only the
summaries -- not the items -- are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.scratch import StagedTables

TOTAL_KEY = "\u0000items"


def _shrink(counts: dict[str, int], counters: int) -> dict[str, int]:
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return {k: v - cut for k, v in counts.items() if v > cut}


def _summaries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        items = 0
        for batch in batches:
            items += len(batch)
            for name, c in batch["item"].value_counts().items():
                counts[name] = counts.get(name, 0) + int(c)
            if len(counts) > 2 * counters:
                counts = _shrink(counts, counters)
        counts = _shrink(counts, counters)
        rows = list(counts.items()) + [(TOTAL_KEY, items)]
        yield pd.DataFrame(rows, columns=["item", "estimate"])
    return summarise


def heavy_hitters(items: DataFrame, column: str, share: float, counters: int) -> DataFrame:
    """Items whose estimated count reaches ``share`` of all items.

    Returns (item, estimate, total).  With counters >= 4 / share, every item
    above twice the share is reported and none below the share.
    """
    # written first, because both the counts and their total are read from them
    summaries = StagedTables(items.sparkSession, "heavy-hitters").write(
        items.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
        .mapInPandas(_summaries(counters), "item string, estimate long"), "summaries")
    merged = summaries.groupBy("item").agg(F.sum("estimate").alias("estimate"))
    # The item total is a single row: broadcasting it makes the join one
    # pass over the items, not a product of two tables.
    total = merged.where(F.col("item") == TOTAL_KEY).select(F.col("estimate").alias("total"))
    return (merged.where(F.col("item") != TOTAL_KEY).crossJoin(F.broadcast(total))
            .where(F.col("estimate") >= F.col("total") * F.lit(share)))
