"""Command-line entry point: prepare the catalogue and write all 22 reports.

    python -m marquee.plans.run_all <exports folder> <output folder>

The exports folder holds ``movies`` and ``credits`` (Parquet tables, or CSV
exports ``movies.csv`` and ``credits.csv``).  The output folder receives the
prepared catalogue under ``catalog/`` and one Parquet table per report under
``reports/``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import advanced, business, exploratory, prepare
from marquee.sources.scratch import new_run_folder
from marquee.sources.tables import read_table, write_table

REPORTS = {
    "top_grossing": exploratory.top_grossing,
    "genre_ratings": exploratory.genre_ratings,
    "releases_per_year": exploratory.releases_per_year,
    "top_profit": exploratory.top_profit,
    "top_roi": exploratory.top_roi,
    "genre_popularity": exploratory.genre_popularity,
    "language_distribution": exploratory.language_distribution,
    "most_voted": exploratory.most_voted,
    "revenue_rank_in_genre": advanced.revenue_rank_in_genre,
    "running_revenue_by_year": advanced.running_revenue_by_year,
    "rating_percentiles": advanced.rating_percentiles,
    "director_roi": advanced.director_roi,
    "genre_revenue_share": advanced.genre_revenue_share,
    "above_genre_roi": advanced.above_genre_roi,
    "yoy_revenue_growth": advanced.yoy_revenue_growth,
    "top_actors": advanced.top_actors,
    "mid_budget_genre_roi": business.mid_budget_genre_roi,
    "reliable_directors": business.reliable_directors,
    "release_month_performance": business.release_month_performance,
    "rating_band_comparison": business.rating_band_comparison,
    "hidden_gems": business.hidden_gems,
    "decade_trends": business.decade_trends,
}


def run_all_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare the catalogue from ``folder`` and write every report below ``out``.

    Returns a manifest with one row per report: its name, row count and path.
    The reports read the prepared catalogue, so the exports are parsed once.
    """
    out = (out or new_run_folder(spark, "reports")).rstrip("/")
    catalog = f"{out}/catalog"
    prepare.prepare_catalog(spark, folder, catalog)
    manifest = []
    for name, report in REPORTS.items():
        path = write_table(report(spark, catalog), f"{out}/reports", name)
        manifest.append((name, read_table(spark, f"{out}/reports", name).count(), path))
    return spark.createDataFrame(manifest, "report string, row_count bigint, path string")


def main(argv: list[str]) -> None:
    from marquee.session import build_session

    if len(argv) != 2:
        raise SystemExit(__doc__)
    spark = build_session()
    run_all_reports(spark, argv[0], argv[1]).show(len(REPORTS), truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
