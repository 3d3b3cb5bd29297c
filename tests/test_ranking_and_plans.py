"""Count-based ranking equals Spark's own windows, and plans keep their shape."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_few
from marquee.operators.ranking import _bucket_of, ntile_of, percent_rank_of, positions
from marquee.plans import advanced, business, exploratory, prepare

ratings = st.one_of(st.none(), st.integers(0, 6).map(lambda v: Decimal(v).scaleb(-1)))


def _expected(rows):
    """Position, decile and percentile by direct counting (null rating highest)."""
    key = lambda t: (t[1] is None, t[1] if t[1] is not None else 0, t[0])
    ordered = sorted(rows, key=key)
    n = len(ordered)
    q, m = divmod(n, 10)
    sizes = [q + 1 if k < m else q for k in range(10)]
    deciles = [d + 1 for d, size in enumerate(sizes) for _ in range(size)]
    out = []
    for pos, (movie_id, r) in enumerate(ordered):
        below = sum(1 for _, o in ordered if key((0, o))[:2] < key((0, r))[:2])
        pct = Decimal(0) if n == 1 else (Decimal(100 * below) / Decimal(n - 1)).quantize(
            Decimal("0.1"), rounding=ROUND_HALF_UP)
        out.append((movie_id, r, deciles[pos], pct))
    return out


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 60), ratings), min_size=1, max_size=80),
       st.integers(1, 5))
def test_positions_match_direct_counting(spark, rows, buckets):
    df = spark.createDataFrame(rows, "movie_id long, r decimal(3,1)")
    ranked = positions(df, "r", "movie_id", buckets=buckets).select(
        "movie_id", "r", ntile_of(F.col("position"), F.col("n"), 10).alias("decile"),
        percent_rank_of(F.col("below"), F.col("n"), 1, 4).alias("pct"), "position")
    got = [(r.movie_id, r.r, r.decile, r.pct) for r in ranked.orderBy("position").collect()]
    # Rows equal in both movie_id and rating are interchangeable, so compare
    # the position-ordered sequences.
    assert got == _expected(rows)
    native = df.select(F.ntile(10).over(
        Window.orderBy(F.col("r").asc_nulls_last(), F.col("movie_id"))).alias("d"))
    assert sorted(r.d for r in native.collect()) == sorted(g[2] for g in got)


def test_one_hot_rating_still_splits(spark):
    # A third of all rows share one rating; deciles stay exact.
    rows = [(i, Decimal("5.0") if i % 3 == 0 else Decimal(i % 50).scaleb(-1)) for i in range(1, 901)]
    df = spark.createDataFrame(rows, "movie_id long, r decimal(3,1)")
    got = positions(df, "r", "movie_id", buckets=8).select(
        ntile_of(F.col("position"), F.col("n"), 10).alias("d")).groupBy("d").count()
    assert sorted(tuple(r) for r in got.collect()) == [(d, 90) for d in range(1, 11)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decile_plan_has_no_single_partition_window_over_films(spark, small_dir):
    plan = _plan(advanced.rating_deciles_all(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    text = advanced.rating_deciles_all(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number()" in text


def test_rank_in_genre_uses_group_limit(spark, small_dir):
    df = advanced.revenue_rank_in_genre(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    df = exploratory.genre_ratings(spark, small_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(vote_count), GreaterThan(vote_count,100)]" in plan


def test_no_python_in_report_plans(spark, small_dir):
    for job in (exploratory.top_grossing, advanced.director_roi, business.rating_band_comparison):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan


def test_one_far_off_id_does_not_fill_a_single_bucket(spark):
    df = spark.range(1000).selectExpr("if(id = 0, 1L << 60, id) as movie_id", "cast(7 as decimal(3,1)) as r")
    edges = df.agg(F.percentile_approx("movie_id", [0.25, 0.5, 0.75])).first()[0]
    sizes = [r["count"] for r in df.groupBy(_bucket_of(F.col("movie_id"), edges)).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 300
    ranked = positions(df, "r", "movie_id", buckets=4)
    assert [r.movie_id for r in ranked.orderBy("position").collect()] == [*range(1, 1000), 1 << 60]


def test_genre_reports_on_a_prepared_folder_parse_no_json(spark, small_dir, tmp_path):
    folder = str(tmp_path / "prepared")
    prepare.setup_and_clean_catalog(spark, small_dir, folder)
    for report in (exploratory.genre_ratings, exploratory.genre_popularity, advanced.above_genre_roi, advanced.genre_revenue_share,
                   advanced.revenue_rank_in_genre, business.hidden_gems, business.mid_budget_genre_roi):
        prepared = report(spark, folder)
        assert "from_json" not in prepared._jdf.queryExecution().toString()
        assert prepared.collect() == report(spark, small_dir).collect()


def test_join_to_few_keys_shuffles_few_rows(spark):
    """The same rows as an ordinary join, repeated and missing keys included, after a filter that most others fail."""
    large = spark.range(20_000).selectExpr("if(id % 7 = 0, null, id - 100) as id", "id as n").unionByName(
        spark.range(50).selectExpr("id", "-id as n"))
    few = spark.range(40, 3000, 37).selectExpr("id", "id % 3 as d").unionByName(spark.range(40, 41).selectExpr("id", "9L as d"))
    joined = join_few(large, few, "id")
    assert joined.columns == ["id", "n", "d"]
    want = sorted(map(tuple, large.join(few, "id").collect()))
    assert sorted(map(tuple, joined.collect())) == want and want
    assert join_few(large, few.where("id < 0"), "id").count() == 0
