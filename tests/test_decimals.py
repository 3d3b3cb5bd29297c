"""Exact rounding agrees with Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.decimals import rounded_ratio


def _expected(n: int, d: int, places: int) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


pairs = st.lists(st.tuples(st.integers(-10 ** 15, 10 ** 15), st.integers(1, 10 ** 9)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(pairs, st.sampled_from([0, 1, 2, 4]))
def test_rounded_ratio_matches_decimal(spark, values, places):
    df = spark.createDataFrame(values, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), places, 38)).collect()]
    assert got == [_expected(n, d, places) for n, d in values]


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(5, 10), (-5, 10), (15, 10), (-15, 10), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 0, 10)).collect()]
    assert got == [Decimal(1), Decimal(-1), Decimal(2), Decimal(-2), Decimal(0)]


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(rounded_ratio(F.col("n"), F.col("d"), 2, 10)).first()[0] is None


def test_mean_of_ratings_is_not_rounded_twice(spark):
    # 904 ratings of 6.1 and 1,105 of 6.0: the mean 6.04499... rounds to 6.04.
    from marquee.functions.decimals import mean_of
    rows = [(Decimal("6.1"),)] * 904 + [(Decimal("6.0"),)] * 1105
    df = spark.createDataFrame(rows, "v decimal(3,1)")
    assert df.agg(mean_of("v", 2, 6, scale=1)).first()[0] == Decimal("6.04")
