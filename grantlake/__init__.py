"""grantlake: patent bulk-data ingest, cleaning and reporting on Apache Spark.

The library turns raw tab-separated patent bulk files (or Parquet copies of
them) into five clean tables and answers ranking, share, trend and year-range
questions over them.  Every operation is a function from DataFrames to a
DataFrame, so Catalyst sees one plan per result and can prune, push down and
choose join strategies itself.

Subpackages:

* ``functions``  column expressions: missing tokens, dates, names, rounding.
* ``sources``    raw scans (TSV, zipped TSV, Parquet), column resolution, sinks.
* ``operators``  table builders, generic top-k / rank helpers, graph and merge.
* ``plans``      the named queries, the report, the dashboard, audits, ingest.
* ``streaming``  Structured Streaming versions of ingest and running counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
