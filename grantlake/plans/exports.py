"""Jobs whose result is a set of written files: exports, the report, stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.plans.queries import patents_per_year
from grantlake.plans.report import report_document, top_companies_by_id, top_inventors_by_id
from grantlake.plans.tables import CleanTables
from grantlake.sources.sinks import (
    export_csv,
    export_json,
    partition_counts,
    read_csv,
    read_report_json,
    read_table,
    write_by_year,
    write_table,
)

PATENTS_SCHEMA = "patent_id string, title string, filing_date date, year int, abstract string"
INVENTORS_SCHEMA = "inventor_id string, name string, country string"
COMPANIES_SCHEMA = "company_id string, name string"


def _counts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    dfs = [df.agg(F.lit(name).alias("file_name"), F.count(F.lit(1)).alias("row_count")) for name, df in parts]
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def export_clean_csv(t: CleanTables, out_dir: str) -> DataFrame:
    """Write the clean patents, inventors and companies as CSV; returns data rows per file (read back)."""
    spark = t.patents.sparkSession
    files = [
        ("clean_patents.csv", t.patents, PATENTS_SCHEMA),
        ("clean_inventors.csv", t.inventors, INVENTORS_SCHEMA),
        ("clean_companies.csv", t.companies, COMPANIES_SCHEMA),
    ]
    for name, df, _ in files:
        export_csv(df, f"{out_dir}/{name}")
    return _counts([(name, read_csv(spark, f"{out_dir}/{name}", schema)) for name, _, schema in files])


def write_read_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Replace, replace again, then append the same rows once; read the stored table back."""
    write_table(df, path, "overwrite")
    write_table(df, path, "overwrite")
    write_table(df, path, "append")
    return read_table(df.sparkSession, path)


def store_patents_by_year(patents: DataFrame, path: str) -> DataFrame:
    """Store patents partitioned by year; returns rows per stored partition."""
    write_by_year(patents, path)
    return partition_counts(patents.sparkSession, path)


def read_patents_in_range(spark: SparkSession, path: str, lo: int, hi: int) -> DataFrame:
    """Patents of ``lo <= year <= hi`` from the year-partitioned store (only those partitions are listed)."""
    stored = spark.read.parquet(path)
    return stored.where((F.col("year") >= lo) & (F.col("year") <= hi)).select(
        "patent_id", "title", "filing_date", "year", "abstract"
    )


def report_export(t: CleanTables, out_dir: str, k: int = 10) -> DataFrame:
    """Write top_inventors.csv, top_companies.csv, country_trends.csv and patent_report.json.

    Returns ``(file_name, row_count)``: data rows of each CSV (header excluded), 1 for the JSON.
    """
    spark = t.patents.sparkSession
    inv = top_inventors_by_id(t, k)
    comp = top_companies_by_id(t, k)
    trend = patents_per_year(t)
    export_csv(inv, f"{out_dir}/top_inventors.csv", single_part=True)
    export_csv(comp, f"{out_dir}/top_companies.csv", single_part=True)
    export_csv(trend, f"{out_dir}/country_trends.csv", single_part=True)
    export_json(report_document(t, k), f"{out_dir}/patent_report.json")
    return _counts(
        [
            ("top_inventors.csv", read_csv(spark, f"{out_dir}/top_inventors.csv", "inventor_name string, patent_count bigint")),
            ("top_companies.csv", read_csv(spark, f"{out_dir}/top_companies.csv", "company_name string, patent_count bigint")),
            ("country_trends.csv", read_csv(spark, f"{out_dir}/country_trends.csv", "year int, patent_count bigint")),
            ("patent_report.json", read_report_json(spark, f"{out_dir}/patent_report.json")),
        ]
    )
