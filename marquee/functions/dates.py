"""Calendar expressions: month labels, decades and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date: Column | str) -> Column:
    """Two-digit month, ' - ' and the English month name, blank-padded to 14.

    A May release gives '05 - May' followed by six blanks, so labels sort in
    calendar order and all have the same width.
    """
    d = F.col(date) if isinstance(date, str) else date
    return F.rpad(F.date_format(d, "MM - MMMM"), 14, " ")


def decade(date: Column | str) -> Column:
    """Decade of a date's year: 1999-12-31 is 1990, 2000-01-01 is 2000."""
    d = F.col(date) if isinstance(date, str) else date
    y = F.year(d)
    return y - y % 10


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    t = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """The first instant of a UTC calendar date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86_400)
