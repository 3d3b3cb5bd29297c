"""Credentials in texts, told apart by who else has them.

Every candidate is found with built-in regular expressions and stored by the
hash of its value.  Over the whole corpus, a value that many owners share is
a copied example (documentation, tutorials); one that only its owner has
looks live.  Opaque tokens without a telling name are reported only if they
are specific to an owner.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.scratch import StagedTables
from marquee.sources.tables import read_table

#: Kind, pattern, group that holds the secret, least length of that group.  The
#: first three are always reported; their order breaks ties between spans.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 64),
    ("url_login", r"[a-z]{2,10}://[^\s:@/]{1,64}:([^\s:@/]+)@", 1, 6),
    ("opaque", r"(?<![A-Za-z0-9_-])(?=[a-z_-]{0,64}[A-Z0-9])(?=[A-Z0-9_-]{0,64}[a-z])(?=[A-Za-z_-]{0,64}[0-9])[A-Za-z0-9_-]{20,}+", 0, 20),
)
BASE_KINDS = 3


def _candidates(kind: int, matches: Column, secrets: Column, gaps: Column) -> Column:
    """Per match: its kind and number, the characters before it and in it, and the secret's hash if long enough."""
    return F.when(F.size(matches) > 0, F.transform(matches, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), F.length(F.get(gaps, i)).alias("gap"),
        F.length(m).alias("size"),
        F.when(F.length(F.get(secrets, i)) >= KINDS[kind][3], F.sha2(F.get(secrets, i), 256)).alias("secret"))))


def find_secrets(docs: DataFrame, owner_col: str, repository_col: str, id_col: str = "doc_id",
                 text_col: str = "text", example_owners: int = 3, example_repositories: int = 20) -> DataFrame:
    """All secrets of each text with their ownership.

    Returns one row per input row: ``id_col`` and ``secrets``, an array sorted
    by start with start, end (code points, end exclusive), kind (position in
    KINDS), owners and repositories (distinct holders of the value in all
    texts; null holders do not count) and live.  A value held by
    ``example_owners`` owners, or by two owners in ``example_repositories``
    repositories, is a copied example and not live; one owner's value stays
    live however often it is repeated.  A null text counts as empty.
    """
    tables = StagedTables(docs.sparkSession, "secrets")
    frame = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
                        F.col(repository_col).cast("string").alias("repository"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    patterns = [p if name != "hex" else "[0-9a-f]{16,}" for name, p, _, _ in KINDS]
    frame = frame.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"m{k}")
                                for k, p in enumerate(patterns)])
    frame = frame.select("id", "owner", "repository", *[
        F.when(F.size(f"m{k}") > 0, _candidates(
            k, F.col(f"m{k}"),
            F.regexp_extract_all("text", F.lit(p), F.lit(KINDS[k][2])) if KINDS[k][2] else F.col(f"m{k}"),
            F.split("text", p, -1))).alias(f"f{k}") for k, p in enumerate(patterns)])
    found = tables.write(frame.select(
        F.monotonically_increasing_id().alias("row"), "id", "owner", "repository",
        F.flatten(F.filter(F.array(*[f"f{k}" for k in range(len(KINDS))]), lambda x: x.isNotNull())).alias("found")),
        "found")

    order = "partition by row, kind order by number"
    spans = (found.select("row", "owner", "repository", F.inline("found"))
             .withColumn("start", F.expr(f"sum(gap + size) over ({order}) - size"))
             .where("secret is not null"))
    spans = tables.write(spans.select("row", "owner", "repository", "kind", "start",
                                      (F.col("start") + F.col("size")).alias("end"), "secret"), "spans")
    holders = (spans.select("secret", "owner", "repository").distinct().groupBy("secret", "owner")
               .agg(F.count("repository").alias("repositories"))
               .groupBy("secret").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = spans.join(holders, "secret").withColumn(
        "live", (F.col("owners") < example_owners)
        & ((F.col("owners") < 2) | (F.col("repositories") < example_repositories)))
    judged = judged.where((F.col("kind") < BASE_KINDS) | F.col("live"))
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("secrets"))
    none = F.array().cast(per_row.schema["secrets"].dataType)
    return (found.select("row", "id").join(per_row, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets")))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts and positions, with sources as owners and documents as their repositories."""
    docs = read_table(spark, folder, "documents")
    secrets = F.col("secrets")
    count = lambda k: F.size(F.filter(secrets, lambda s: s["kind"] == k)).cast("long")
    return find_secrets(docs.withColumn("repository", F.col("doc_id")), "source", "repository").select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k][0]}") for k in range(BASE_KINDS)],
        F.sha2(_written(F.filter(secrets, lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _written(secrets).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"))


def redact_live(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Documents with their live secrets replaced by ``mark``; copied examples stay.

    Takes and returns the columns doc_id, text, source, n_chars and any others.
    Rows equal in id and text are treated alike.
    """
    key = F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b"))
    numbered = docs.select(key.alias("row_id"), F.struct(*[F.col(c) for c in docs.columns]).alias("doc"))
    found = find_secrets(numbered.select("row_id", "doc.text", "doc.source"), "source", "row_id", "row_id")
    live = found.select("row_id", F.filter("secrets", lambda s: s["live"]).alias("live")).where(F.size("live") > 0).dropDuplicates(["row_id"])
    text = F.col("doc.text")
    # spans of different kinds overlap: each piece of text runs from the furthest end so far to the next start
    ends = F.transform("live", lambda s, i: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.coalesce(F.array_max(F.transform(F.slice("live", 1, i), lambda p: p["end"])), F.lit(0)).alias("before")))
    pieces = F.transform(ends, lambda s: F.when(s["start"] >= s["before"], F.concat(
        F.substring(text, (s["before"] + 1).cast("int"), (s["start"] - s["before"]).cast("int")), F.lit(mark)))
        .otherwise(F.lit("")))
    tail = F.substring(text, (F.array_max(F.transform("live", lambda s: s["end"])) + 1).cast("int"), F.length(text))
    clean = F.when(F.col("live").isNotNull(), F.concat(F.array_join(pieces, ""), tail)).otherwise(text)
    joined = numbered.join(live, "row_id", "left").withColumn("clean", clean)
    return joined.select(*[
        F.col("clean").alias(c) if c == "text"
        else F.when(F.col("live").isNotNull(), F.length("clean").cast("long")).otherwise(F.col("doc.n_chars")).alias(c)
        if c == "n_chars" else F.col("doc").getField(c).alias(c) for c in docs.columns])
