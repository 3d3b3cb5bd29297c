"""SQL text for exact rounding, used by the DuckDB statements that check the jobs.

DuckDB's ``/`` and ``avg`` return doubles even for decimals, so the check
statements round ``num / den`` in 128-bit integers, the same way
:mod:`marquee.functions.decimals` does in Spark.
"""

from __future__ import annotations


def rdiv(num: str, den: str, places: int, precision: int) -> str:
    """SQL for num / den rounded half away from zero, as DECIMAL(precision, places)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"NULLIF(CAST({den} AS HUGEINT), 0)"
    q = f"(sign({n}) * ((2 * abs({n}) * {10 ** places} + {d}) // (2 * {d})))"
    return f"CAST({q} / {10 ** places} AS DECIMAL({precision},{places}))"


def mean(col: str, places: int, precision: int, scale: int = 0, divisor: int = 1) -> str:
    """SQL for the exact mean of ``col`` (an aggregate), rounded."""
    return rdiv(f"sum({col}) * {10 ** scale}", f"count({col}) * {divisor * 10 ** scale}",
                places, precision)


def total(col: str, divisor: int, places: int, precision: int) -> str:
    """SQL for sum(col) / divisor, rounded."""
    return rdiv(f"sum({col})", str(divisor), places, precision)


# Prepared film rows, film-genre bridge, genre lookup and genre rows over the
# raw views ``movies`` and ``credits``.
CATALOG_CTES = f"""
pm AS (
  SELECT *,
    CASE WHEN budget > 0 AND revenue > 0 THEN {rdiv('revenue', 'budget', 4, 12)} END AS roi,
    CASE WHEN budget > 0 AND revenue > 0 THEN revenue - budget END AS profit
  FROM movies
),
ge AS (
  SELECT movie_id, CAST(g.id AS INTEGER) AS genre_id, g.name AS genre_name
  FROM (SELECT movie_id,
               unnest(from_json(genres_raw, '[{{"id":"VARCHAR","name":"VARCHAR"}}]')) AS g
        FROM movies WHERE genres_raw IS NOT NULL AND genres_raw <> '[]')
),
genres AS (SELECT genre_id, min(genre_name) AS genre_name FROM ge GROUP BY genre_id),
mg AS (SELECT DISTINCT movie_id, genre_id FROM ge),
gr AS (
  SELECT pm.*, mg.genre_id, genres.genre_name
  FROM pm JOIN mg ON pm.movie_id = mg.movie_id JOIN genres ON mg.genre_id = genres.genre_id
),
crew AS (
  SELECT movie_id, e.name AS name, e.job AS job
  FROM (SELECT movie_id, unnest(from_json(crew_raw, '[{{"name":"VARCHAR","job":"VARCHAR"}}]')) AS e
        FROM credits)
),
castm AS (
  SELECT movie_id, e.name AS actor_name, CAST(e."order" AS INTEGER) AS billing_order
  FROM (SELECT movie_id, unnest(from_json(cast_raw, '[{{"name":"VARCHAR","order":"VARCHAR"}}]')) AS e
        FROM credits)
)
"""


def with_catalog(body: str) -> str:
    """A statement over the catalogue CTEs."""
    return f"WITH {CATALOG_CTES.strip()}\n{body.strip()}"
