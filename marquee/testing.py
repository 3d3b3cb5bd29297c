"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

TABLES = ("movies", "credits", "movie_changes")


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def duckdb_rows(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    import os
    os.environ.setdefault("TZ", "UTC")
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(a, b) -> tuple[bool, list]:
    """Order-insensitive comparison; returns (equal, a sample of differing rows)."""
    ca = Counter(tuple(_norm(v) for v in r) for r in a)
    cb = Counter(tuple(_norm(v) for v in r) for r in b)
    if ca == cb:
        return True, []
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, [("spark_only", only_a), ("duckdb_only", only_b)]
