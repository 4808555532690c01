"""Sinks: stored tables, CSV exports, the JSON report and the year-partitioned patent store.

All writers are Spark writers, so files land in folders of part files that
any executor can produce in parallel.  A CSV "file" such as
``clean_patents.csv`` is therefore a folder of CSV parts, each with a header;
Spark's CSV reader reads the folder back as one table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.plans.report import REPORT_SCHEMA
from grantlake.sources.storage import TEXT_CODEC

# CSV dialect of the exports: comma separated, header line, a field quoted only
# when it holds a comma, quote or line break, inner quotes doubled, NULL as an
# empty field, values written exactly (no white-space trimming).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a table as Parquet, replacing (``overwrite``) or adding to (``append``) it."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_csv(
    df: DataFrame, path: str, single_part: bool = False, order: list | None = None, mode: str = "errorifexists"
) -> None:
    """Write CSV with a header and minimal quoting.

    ``single_part`` writes one part file (only for small report tables, where
    ``order`` fixes the row order).  An existing ``path`` is an error unless
    the caller asks for ``mode="overwrite"``.
    """
    out = df
    if single_part:
        out = out.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported CSV folder back with its schema; empty fields are NULL."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def report_json_text(report: DataFrame) -> str:
    """The one-row report as JSON text indented by two spaces, non-ASCII as \\u escapes.

    The report row holds k entries per list, so gathering it is bounded.
    """
    rows = report.collect()
    if len(rows) != 1:
        raise ValueError(f"a report has exactly one row, got {len(rows)}")
    r = rows[0]
    doc = {
        "total_patents": r["total_patents"],
        "top_inventors": [{"name": x["name"], "patents": x["patents"]} for x in r["top_inventors"]],
        "top_companies": [{"name": x["name"], "patents": x["patents"]} for x in r["top_companies"]],
        "top_countries": [{"country": x["country"], "share": x["share"]} for x in r["top_countries"]],
    }
    return json.dumps(doc, indent=2, ensure_ascii=True, allow_nan=False)


def export_json(report: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write the report as one JSON document (a one-part text folder); returns the text.

    An existing ``path`` is an error unless the caller asks for ``mode="overwrite"``.
    """
    text = report_json_text(report)
    spark = report.sparkSession
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(mode).text(path)
    return text


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written report back into one row of the report schema."""
    doc = spark.read.text(path, wholetext=True)
    return doc.select(F.from_json("value", REPORT_SCHEMA).alias("r")).select("r.*")


def write_by_year(df: DataFrame, path: str, col: str = "year", mode: str = "errorifexists") -> None:
    """Store a table with one folder per ``col`` value (NULL in its own folder).

    Rows are gathered by ``col`` first, so the number of files follows the size
    of the table and not tasks times values; large values stay split over tasks.
    """
    df.hint("rebalance", F.col(col)).sortWithinPartitions(col).write.mode(mode).partitionBy(col).parquet(path, compression=TEXT_CODEC)


def partition_counts(spark: SparkSession, path: str, col: str = "year") -> DataFrame:
    """Rows per stored partition, from the partition column (answered by the scan, no data columns read)."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col(col).cast("int").alias(col))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
