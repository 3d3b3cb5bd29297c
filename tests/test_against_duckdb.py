"""Every job with a DuckDB statement returns the same rows as that statement.

The statements live in ``marquee.plans.report_sql`` as ``<JOB>_SQL``; the
job of the same name is looked up in the plan modules.
"""

from __future__ import annotations

import pytest

from marquee.plans import (advanced, business, change_feed, exploratory, film_documents, genre_reports,
                           market, past_states, people, prepare, quality, report_sql, sketch_reports)
from marquee.testing import duckdb_rows, same_rows, spark_rows

MODULES = [prepare, quality, exploratory, advanced, business, people, genre_reports, change_feed,
           past_states, market, film_documents, sketch_reports]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


CASES = sorted(c[:-4].lower() for c in dir(report_sql) if c.endswith("_SQL"))


def test_every_statement_has_a_job():
    for name in CASES:
        assert callable(_job(name))


@pytest.mark.parametrize("name", CASES)
def test_small_tables(spark, small_dir, name):
    cols, got = spark_rows(_job(name)(spark, small_dir))
    want_cols, want = duckdb_rows(small_dir, getattr(report_sql, name.upper() + "_SQL"))
    assert cols == want_cols
    equal, diff = same_rows(got, want)
    assert equal, diff


@pytest.mark.parametrize("name", CASES)
def test_odd_tables(spark, odd_dir, name):
    cols, got = spark_rows(_job(name)(spark, odd_dir))
    _, want = duckdb_rows(odd_dir, getattr(report_sql, name.upper() + "_SQL"))
    equal, diff = same_rows(got, want)
    assert equal, diff
