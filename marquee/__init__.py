"""marquee: film-catalogue analytics on Apache Spark.

The package turns raw catalogue exports (films, credits and a change feed)
into a prepared catalogue and a set of reports, all as lazy Spark DataFrame
plans.  Sub-packages:

* ``sources``   -- reading and writing tables (Parquet, CSV exports).
* ``functions`` -- column expressions: exact decimal rounding, JSON lists,
  dates and text normalisation.
* ``operators`` -- reusable DataFrame building blocks (genre unnesting,
  people credits, distributed ranking, change merging, graph algorithms,
  sketches).
* ``plans``     -- the catalogue preparation job and every report.
* ``streaming`` -- Structured Streaming jobs over the change feed.
"""

__version__ = "0.1.0"
