"""Exact decimal arithmetic for money, ratios and means.

Reports round half away from zero to a fixed number of places.  Spark's
``avg`` returns a double for integers and keeps only four extra places for
decimals, so a mean of 6.044997... would first become 6.04500 and then round
to 6.05.  These helpers instead compute ``num / den`` from exact integers:

    q = (2 * |num| * 10**places + den) div (2 * den),   result = sign(num) * q / 10**places

Every step is a decimal(38, 0) integer operation, so the result is exact for
any row count and stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int_lit(value: int) -> Column:
    return F.lit(Decimal(value)).cast(f"decimal({max(len(str(value)), 1)},0)")


def unscaled(col: Column | str, scale: int) -> Column:
    """The decimal ``col`` times 10**scale, as an exact integer."""
    c = F.col(col) if isinstance(col, str) else col
    if scale:
        c = c * _int_lit(10 ** scale)
    return c.cast(_INT)


def exact_sum(col: Column | str) -> Column:
    """Sum that never overflows 64 bits: integers are widened before adding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(_INT))


def rounded_ratio(num: Column, den: Column, places: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero, as decimal(precision, places).

    ``num`` and ``den`` must hold whole numbers; a null or zero ``den`` gives
    null.  A result that does not fit ``precision`` raises an error.
    """
    n = num.cast(_INT)
    d = F.when(den != 0, den).cast(_INT)
    twice_den = d * _int_lit(2)
    top = F.abs(n) * _int_lit(2 * 10 ** places) + d
    q = ((top - top % twice_den) / twice_den).cast(_INT)
    signed = F.when(n < 0, -q).otherwise(q)
    if places:
        signed = signed * F.lit(Decimal(1).scaleb(-places))
    return signed.cast(f"decimal({precision},{places})")


def scaled_to(col: Column | str, divisor: int, places: int, precision: int,
              scale: int = 0) -> Column:
    """A value with ``scale`` decimals divided by ``divisor`` and rounded.

    ``scaled_to(revenue, 1_000_000, 1, 20)`` is revenue in millions to one place.
    """
    return rounded_ratio(unscaled(col, scale), _int_lit(divisor * 10 ** scale),
                         places, precision)


def mean_of(col: Column | str, places: int, precision: int, scale: int = 0,
            divisor: int = 1) -> Column:
    """Exact mean of the non-null values of ``col`` (an aggregate expression).

    ``scale`` is the number of decimals ``col`` carries and ``divisor`` an
    extra unit change (10**6 for millions).  Null when every value is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    num = unscaled(exact_sum(c) if not scale else F.sum(c), scale)
    den = F.count(c).cast(_INT) * _int_lit(divisor * 10 ** scale)
    return rounded_ratio(num, den, places, precision)


def sum_of(col: Column | str, places: int, precision: int, divisor: int = 1) -> Column:
    """Exact sum of an integer column divided by ``divisor`` and rounded."""
    return rounded_ratio(exact_sum(col), _int_lit(divisor), places, precision)
