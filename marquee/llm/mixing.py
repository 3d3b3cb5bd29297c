"""Mixing sources to target weights when documents may belong to several sources.

Documents are summed up by membership pattern (the set of sources that hold
them).  A min-cost flow routes each pattern's words to the quotas of its
sources; taking the same words again costs more each time, so repetition is
spread evenly.  The flow works on one number per pattern.  It comes back to the
documents as a few cuts in their seeded random order, so the final step looks
at each document alone and moves no text.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.scratch import StagedTables
from marquee.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
FIRST = -(1 << 63)
EXACT = 100


def capped_shares(sizes: dict, weights: dict, cap: float) -> dict:
    """Split the sum of ``sizes`` by weight; no share exceeds ``cap`` times its size.

    What a capped share cannot take is split again by weight among the others.
    """
    shares, left, still = {}, float(sum(sizes.values())), set(sizes)
    while still:
        total = sum(weights[s] for s in still)
        over = {s for s in still if left * weights[s] / total > cap * sizes[s]}
        for s in over or still:
            shares[s] = float(cap * sizes[s]) if over else left * weights[s] / total
        if not over:
            break
        left -= sum(shares[s] for s in over)
        still -= over
    return shares


def min_cost_flow(edges: list[list], source, sink) -> None:
    """Send as much as possible from source to sink as cheaply as possible.

    ``edges`` are [from, to, capacity, cost]; each gets the flow as a fifth item.
    """
    out = {}
    for k, edge in enumerate(edges):
        edge.append(0)
        out.setdefault(edge[0], []).append((k, 1))
        out.setdefault(edge[1], []).append((k, -1))
    while True:
        cost, came, queue, waiting = {source: 0}, {}, [source], {source}
        for node in queue:
            waiting.discard(node)
            for k, way in out.get(node, ()):
                start, end, capacity, price, flow = edges[k]
                other, room = (end, capacity - flow) if way > 0 else (start, flow)
                if room > 0 and cost[node] + way * price < cost.get(other, float("inf")):
                    cost[other], came[other] = cost[node] + way * price, (node, k, way, room)
                    if other not in waiting:
                        waiting.add(other)
                        queue.append(other)
        if sink not in came:
            return
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = came[node][0]
        amount = min(room for *_, room in path)
        for _, k, way, _ in path:
            edges[k][4] += way * amount


def measured(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Adds to a struct ``doc`` of the input columns: members, size in words and place in the seeded order.

    ``members`` are the distinct sources, sorted, each written "s" + name; "n" is the null source.
    """
    members = F.array_sort(F.array_distinct(F.transform(
        sources, lambda s: F.coalesce(F.concat(F.lit("s"), s), F.lit("n")))))
    return docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), members.alias("members"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("place"))


def plan_mix(sizes: DataFrame, quotas: dict[str, float], max_repeats: int = 3) -> DataFrame:
    """Cuts in each pattern's seeded order so that every source gets its quota of words.

    ``sizes`` has members, size and place; ``quotas`` are words by member.  The
    driver gets one row per pattern and source, not per document.
    """
    spark = sizes.sparkSession
    bucket = F.shiftright("place", 64 - BUCKET_BITS).alias("bucket")
    sums = sizes.groupBy("members", bucket).agg(F.sum("size").alias("words"))
    patterns = {tuple(r.members): r.words for r in sums.groupBy("members").agg(F.sum("words").alias("words")).collect()}
    edges = []
    for members, words in patterns.items():
        edges += [["start", members, words, repeat] for repeat in range(max_repeats)]
        edges += [[members, s, max_repeats * words, 0] for s in members]
    edges += [[s, "end", round(q), 0] for s, q in quotas.items()]
    min_cost_flow(edges, "start", "end")

    ends, at = [], dict.fromkeys(patterns, 0)
    for start, member, _, _, flow in edges:
        if isinstance(start, tuple) and patterns[start]:
            at[start] += flow
            repeat, offset = divmod(at[start], patterns[start])
            ends.append((list(start), len(ends), member, repeat, offset))
    cuts = spark.createDataFrame(ends, "members array<string>, cut int, member string, repeat long, offset long")
    before = F.expr("sum(words) over (partition by members order by bucket) - words")
    hit = (sums.withColumn("before", before).join(F.broadcast(cuts), "members")
           .where("offset >= before and offset < before + words")
           .select("members", "bucket", "cut", (F.col("offset") - F.col("before")).alias("rest")))
    near = sizes.select("members", bucket, "size", "place").join(F.broadcast(hit), ["members", "bucket"])
    reached = F.expr("sum(size) over (partition by cut order by place, size rows unbounded preceding)")
    places = {r.cut: r for r in near.withColumn("reached", reached).groupBy("cut", "bucket").agg(
        F.min(F.when(F.col("reached") > F.col("rest"), F.col("place"))).alias("place")).collect()}

    plans = {}
    for members, cut, member, repeat, offset in ends:
        found, place = places.get(cut), FIRST
        if offset and found is not None:
            following = (found.bucket + 1) << (64 - BUCKET_BITS)
            place = found.place if found.place is not None else following
            if place >= 1 << 63:
                repeat, place = repeat + 1, FIRST
        plans.setdefault(tuple(members), []).append((repeat, place, member))
    return spark.createDataFrame([(list(m), c) for m, c in plans.items()],
                                 "members array<string>, cuts array<struct<repeat:long,place:long,member:string>>")


def takes(sizes: DataFrame, plan: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``takes``: for each time a document is taken, the source that it is taken for."""
    served = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda repeat: F.get(F.filter(
        "cuts", lambda c: (c["repeat"] > repeat) | ((c["repeat"] == repeat) & (c["place"] > F.col("place")))), F.lit(0))["member"])
    return (sizes.join(F.broadcast(plan), "members", "left")
            .withColumn("takes", F.coalesce(F.filter(served, lambda s: s.isNotNull()), F.array().cast("array<string>")))
            .drop("cuts"))


def nearest_sum(sizes: list[int], goal: int) -> list[int]:
    """Places of the sizes whose sum comes nearest to ``goal``: large ones as they fit, then the best of the rest."""
    chosen = []
    for k, size in enumerate(sizes[:-EXACT]):
        if size <= goal:
            chosen.append(k)
            goal -= size
    start, sums = max(len(sizes) - EXACT, 0), [1]  # bit s is set if some of the sizes so far add up to s
    for size in sizes[start:]:
        sums.append((sums[-1] | sums[-1] << size) & ((1 << 2 * goal + 1) - 1))
    reached = min((abs(goal - s), s) for s in range(2 * goal + 1) if sums[-1] >> s & 1)[1] if goal else 0
    for k in range(len(sums) - 1, 0, -1):
        if not sums[k - 1] >> reached & 1:
            chosen.append(start + k - 1)
            reached -= sizes[start + k - 1]
    return chosen


def fillers(taken: DataFrame, quotas: dict[str, float], max_repeats: int = 3) -> DataFrame:
    """Documents to take more often, so that each source comes as near its quota as its documents allow.

    ``taken`` is from :func:`takes`.  What a source lacks is less than one of its
    documents.  A few of each size can fill that, so the driver gets only as many as
    the gap can hold, chosen by their seeded places.  Returns place, and in ``more``
    the source once for each further time.
    """
    spark = taken.sparkSession
    got = {r.member: r.words for r in taken.select(F.explode("takes").alias("member"), "size")
           .groupBy("member").agg(F.sum("size").alias("words")).collect()}
    lacking = {m: round(q - got.get(m, 0)) for m, q in quotas.items() if q - got.get(m, 0) >= 1}
    gaps = spark.createDataFrame(list(lacking.items()), "member string, gap long")
    spare = (taken.where((F.col("size") > 0) & (F.size("takes") < max_repeats)).select(
        F.element_at("members", (F.pmod("place", F.size("members")) + 1).cast("int")).alias("member"), "size", "place",
        F.explode(F.sequence(F.size("takes"), F.lit(max_repeats - 1))).alias("times"),
        F.floor(F.log2("size")).cast("int").alias("class"))
        .join(F.broadcast(gaps), "member").where(F.col("size") <= 2 * F.col("gap")).drop("gap"))
    counts = {(r.member, r["class"]): r["count"] for r in spare.groupBy("member", "class").count().collect()}
    shares = []
    for member, gap in lacking.items():
        for size in range(gap.bit_length(), -1, -1):
            if count := counts.get((member, size)):
                shares.append((member, size, 4 * (gap / 2 ** size + 4) / count))
                gap = max(gap - count * 2 ** size, min(gap, 2 ** (size + 1)))
    some = spare.join(F.broadcast(spark.createDataFrame(shares, "member string, class int, share double")), ["member", "class"]).where(
        F.col("place") / 2.0 ** 64 + 0.5 < F.col("share")).groupBy("member", "class", "times", "place").agg(F.sum("size").alias("size"))
    found = defaultdict(list)
    for r in sorted(some.collect(), key=lambda r: (-r["class"], r.times, r.place)):
        found[r.member].append((r.size, r.place))
    more = defaultdict(list)
    for member, rows in found.items():
        for k in nearest_sum([size for size, _ in rows], lacking[member]):
            more[rows[k][1]].append(member)
    return spark.createDataFrame(list(more.items()), "place long, more array<string>")


def with_fillers(taken: DataFrame, more: DataFrame) -> DataFrame:
    """``taken`` with the documents in ``more``, which are few, taken more often."""
    return taken.join(F.broadcast(more), "place", "left").withColumn(
        "takes", F.concat("takes", F.coalesce("more", F.array()))).drop("more")


def source_quotas(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3) -> tuple[dict, dict]:
    """Words of each source and its quota; sources in name order, null last, take the weights in turn."""
    totals = {r.member: r.words for r in sizes.select(F.explode("members").alias("member"), "size")
              .groupBy("member").agg(F.sum("size").alias("words")).collect()}
    order = sorted(totals, key=lambda m: (m == "n", m))
    return totals, capped_shares(totals, {m: weights[k % len(weights)] for k, m in enumerate(order)}, cap)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, next to its source's size and target."""
    rows = measured(read_table(spark, folder, "documents"), F.array("source"))
    sizes = StagedTables(spark, "mixing").write(
        rows.select(F.col("doc.doc_id").alias("doc_id"), "members", "size", "place"), "sizes")
    totals, quotas = source_quotas(sizes)
    targets = spark.createDataFrame([([m], totals[m], quotas[m]) for m in totals],
                                    "members array<string>, source_size long, target double")
    taken = takes(sizes, plan_mix(sizes, quotas))
    return with_fillers(taken, fillers(taken, quotas)).join(F.broadcast(targets), "members").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("takes")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    rows = measured(docs, F.array("source"))
    sizes = StagedTables(docs.sparkSession, "mixing").write(rows.select("members", "size", "place"), "sizes")
    quotas = source_quotas(sizes)[1]
    plan = plan_mix(sizes, quotas)
    return with_fillers(takes(rows, plan), fillers(takes(sizes, plan), quotas)).withColumn("taken_for", F.explode("takes")).select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns])
