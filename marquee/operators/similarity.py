"""Set-similarity join: pairs of items whose sets have a high Jaccard index.

Candidates come from MinHash banding (Broder, 1997; Indyk & Motwani, 1998):
``bands`` groups of ``rows`` min-hashes each; two sets sharing any band key
become a candidate.  With rows=2 and bands=25 a pair with Jaccard 0.5 is
missed with probability (1 - 0.25)^25 < 0.1%, and more similar pairs even
less often.  Every candidate is then verified exactly on the two sets, so
no reported pair is wrong.  Min-hashes are built-in ``xxhash64`` values over
the set, evaluated inside whole-stage code generation; band keys are joined
as a self-join, which adaptive execution splits when one key is hot.

Items with identical sets are collapsed first: banding and verification run
once per distinct set, and item pairs are expanded from the set pairs at the
end.  Without this, a set shared by many items would put the same item pair
into every band and verify it once per band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

BLOCK_ITEMS = 1000


def _min_hash(values, seed: int):
    """Smallest seeded hash over an array column: one min-wise hash of the set."""
    return F.array_min(F.transform(values, lambda x: F.xxhash64(x, F.lit(seed))))


def _band_keys(sets: DataFrame, set_col: str, bands: int, rows: int) -> DataFrame:
    """The rows of ``sets`` once per band, with ``band`` and ``key``."""
    keys = []
    for band in range(bands):
        mins = [_min_hash(F.col(set_col), band * rows + r) for r in range(rows)]
        keys.append(F.struct(F.lit(band).alias("band"), F.xxhash64(*mins).alias("key")))
    return sets.select("*", F.inline(F.array(*keys)))


def _similar_set_pairs(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Pairs of distinct sets (set_a < set_b by id) with Jaccard >= threshold.

    The sets travel with their band keys, so that a candidate is verified where it
    arises.  Only similar pairs are shuffled, not the far more numerous candidates.
    """
    keyed = _band_keys(sets.select("set_id", "members"), "members", bands, rows)
    left = keyed.select(F.col("set_id").alias("set_a"), F.col("members").alias("members_a"), "band", "key")
    right = keyed.select(F.col("set_id").alias("set_b"), F.col("members").alias("members_b"), "band", "key")
    size_a, size_b = F.size("members_a"), F.size("members_b")
    return (left.join(right, ["band", "key"])
            .where((F.col("set_a") < F.col("set_b")) & (F.least(size_a, size_b) >= F.lit(threshold) * F.greatest(size_a, size_b)))
            .select("set_a", "set_b", F.size(F.array_intersect("members_a", "members_b")).alias("shared"),
                    (size_a + size_b).alias("sizes"))
            .select("set_a", "set_b", "shared", (F.col("sizes") - F.col("shared")).alias("union"))
            .where(F.col("shared") >= F.lit(threshold) * F.col("union"))
            .distinct())


def similar_pairs(sets: DataFrame, id_col: str, set_col: str, threshold: float,
                  bands: int = 25, rows: int = 2) -> DataFrame:
    """Pairs (a < b) with Jaccard(set_a, set_b) >= threshold, verified exactly.

    ``sets`` has one row per item with a non-empty, sorted array of distinct
    values.  Returns id_a, id_b, shared (intersection size), union (union
    size) and jaccard (double).
    """
    checkpoint_dir(sets.sparkSession)
    # The sets feed four joins; they are written once to the checkpoint
    # folder rather than recomputed from their source for each.
    items = sets.select(F.col(id_col).alias("item"), F.col(set_col).alias("members")).checkpoint()
    # One row per distinct set, named by its smallest item; the grouping
    # combines map-side, so a set shared by many items is no hot task.
    distinct_sets = items.groupBy("members").agg(F.min("item").alias("set_id"), F.count("*").alias("copies"))
    # A set's items travel in blocks, which become pairs only after the last join:
    # the pairs, whose number grows with the square of the copies, are never shuffled.
    blocks = (items.join(distinct_sets, "members")
              .groupBy("set_id", F.expr(f"pmod(xxhash64(item), ceil(copies / {BLOCK_ITEMS}))").alias("block"))
              .agg(F.collect_list("item").alias("items"), F.first(F.size("members")).alias("size"))
              .checkpoint())

    def side(name: str) -> DataFrame:
        return blocks.select(*[F.col(c).alias(f"{c}_{name}") for c in ("set_id", "block", "items")])

    def expanded(pairs: DataFrame) -> DataFrame:
        return (pairs.withColumn("item_a", F.explode("items_a")).withColumn("item_b", F.explode("items_b"))
                .drop("items_a", "items_b"))

    # Items sharing one set: every pair is similar (Jaccard 1).
    same = (expanded(blocks.select(F.col("set_id").alias("set_id_a"), F.col("block").alias("block_a"),
                                   F.col("items").alias("items_a"), F.col("size").alias("shared"))
                     .join(side("b"), (F.col("set_id_a") == F.col("set_id_b")) & (F.col("block_a") <= F.col("block_b"))))
            .where((F.col("block_a") < F.col("block_b")) | (F.col("item_a") < F.col("item_b")))
            .withColumn("union", F.col("shared")))

    # Items of two different similar sets.
    across = expanded(_similar_set_pairs(distinct_sets, threshold, bands, rows)
                      .join(side("a"), F.col("set_a") == F.col("set_id_a"))
                      .join(side("b"), F.col("set_b") == F.col("set_id_b")))
    columns = [F.least("item_a", "item_b").alias("id_a"), F.greatest("item_a", "item_b").alias("id_b"), "shared", "union"]
    return same.select(*columns).unionByName(across.select(*columns)).select(
        "id_a", "id_b", "shared", "union", (F.col("shared") / F.col("union")).alias("jaccard"))
