"""Streaming ingest and running counts.

* :func:`patents_per_year_stream` keeps a count of patent rows per grant
  year.  The state is one counter per year, so it stays small however much
  data arrives; rows arriving late for an old year simply add to it.
* :func:`link_ingest_stream` emits each inventor link of a known patent as
  soon as both the link and its patent have arrived, in either order (a
  stream-stream inner join whose state holds links waiting for their patent).
* :func:`patent_ingest_stream` keeps one row per patent and fills in the
  abstract when it arrives, before or after the patent.  Each micro-batch's
  changed rows are appended under their batch id; the current table is the
  newest row per patent (:func:`current_patents`).
* :func:`report_refresh_stream` appends arriving raw rows to staged tables and
  rewrites the nested report after every micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.dates import grant_year, parse_grant_date
from grantlake.functions.missing import null_if_missing
from grantlake.operators.sentinels import NO_ABSTRACT, UNKNOWN_ID
from grantlake.plans.report import report_document
from grantlake.plans.tables import CleanTables
from grantlake.sources.raw import RawTables
from grantlake.sources.published import latest_run, new_run
from grantlake.sources.sinks import export_json, read_report_json
from grantlake.sources.storage import exists
from grantlake.streaming.sources import read_arriving, text_schema

PATENT_COLUMNS = ["patent_id", "patent_type", "patent_date", "patent_title", "wipo_kind", "num_claims", "withdrawn", "filename"]
ABSTRACT_COLUMNS = ["patent_id", "patent_abstract"]
INVENTOR_COLUMNS = [
    "patent_id", "inventor_sequence", "inventor_id", "disambig_inventor_name_first",
    "disambig_inventor_name_last", "gender_code", "location_id",
]


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    output: str


def _run(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def patents_per_year_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True):
    """Running patent rows per grant year; each update stores the full (small) count table by batch id."""
    rows = read_arriving(spark, source, PATENT_COLUMNS)
    counts = (
        rows.select(grant_year(parse_grant_date("patent_date")).alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint).foreachBatch(store)
    return _run(writer, available_now)


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest stored count table of :func:`patents_per_year_stream`."""
    stored = spark.read.parquet(output)
    newest = stored.select(F.max("batch")).scalar()
    return stored.where(F.col("batch") == newest).select("year", "patent_count").orderBy("year")


def link_ingest_stream(spark: SparkSession, inventor_source: str, patent_source: str, paths: StreamPaths, available_now: bool = True):
    """Patent-to-inventor links of known patents, emitted once both sides have arrived."""
    links = read_arriving(spark, inventor_source, INVENTOR_COLUMNS).select(
        F.col("patent_id"), F.coalesce(null_if_missing("inventor_id"), F.lit(UNKNOWN_ID)).alias("rel_id")
    )
    patents = read_arriving(spark, patent_source, PATENT_COLUMNS).select(F.col("patent_id").alias("known_id"))
    joined = links.join(patents, F.col("patent_id") == F.col("known_id")).select("patent_id", "rel_id")
    writer = (
        joined.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
    )
    return _run(writer, available_now)


def patent_ingest_stream(spark: SparkSession, patent_source: str, abstract_source: str, paths: StreamPaths, available_now: bool = True):
    """Clean patent rows kept current as patents and abstracts arrive in any order."""
    patents = read_arriving(spark, patent_source, PATENT_COLUMNS).select(
        "patent_id",
        null_if_missing("patent_title").alias("title"),
        F.col("patent_date"),
        F.lit(None).cast("string").alias("abstract"),
        F.lit(True).alias("is_patent"),
    )
    abstracts = read_arriving(spark, abstract_source, ABSTRACT_COLUMNS).select(
        "patent_id",
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("patent_date"),
        null_if_missing("patent_abstract").alias("abstract"),
        F.lit(False).alias("is_patent"),
    )
    merged = (
        patents.unionByName(abstracts)
        .groupBy("patent_id")
        .agg(
            F.max(F.when(F.col("is_patent"), F.struct("title", "patent_date"))).alias("p"),
            F.max("abstract").alias("abstract"),
        )
        .where(F.col("p").isNotNull())
    )
    rows = merged.select(
        "patent_id",
        F.col("p.title").alias("title"),
        parse_grant_date("p.patent_date").alias("filing_date"),
        F.coalesce("abstract", F.lit(NO_ABSTRACT)).alias("abstract"),
    ).withColumn("year", grant_year("filing_date"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(store)
    return _run(writer, available_now)


def current_patents(spark: SparkSession, output: str) -> DataFrame:
    """Newest row per patent from the change log of :func:`patent_ingest_stream`."""
    log = spark.read.parquet(output)
    newest = log.groupBy("patent_id").agg(F.max("batch").alias("batch"))
    return log.join(newest, ["patent_id", "batch"]).select("patent_id", "title", "filing_date", "year", "abstract")


REPORT_NAME = "patent_report.json"

LOCATION_COLUMNS = ["location_id", "disambig_city", "disambig_state", "disambig_country", "latitude", "longitude"]
ASSIGNEE_NAME_COLUMNS = [
    "patent_id", "assignee_sequence", "raw_assignee_organization",
    "raw_assignee_individual_name_first", "raw_assignee_individual_name_last", "assignee_type",
]


def staged_report(spark: SparkSession, staged: str, link_columns: list[str], k: int = 10) -> DataFrame:
    """The nested report over every raw row staged so far."""

    def read(name: str, columns: list[str]) -> DataFrame:
        if not exists(spark, f"{staged}/{name}"):
            return spark.createDataFrame([], text_schema(columns))
        return spark.read.schema(text_schema(columns)).parquet(f"{staged}/{name}")

    raw = RawTables.from_frames(
        patents=read("patent_records", PATENT_COLUMNS),
        abstracts=spark.createDataFrame([], text_schema(ABSTRACT_COLUMNS)),
        inventors=read("inventor_rows", INVENTOR_COLUMNS),
        assignee_links=read("assignee_links", link_columns),
        locations=read("locations", LOCATION_COLUMNS),
        assignee_names=read("assignee_names", ASSIGNEE_NAME_COLUMNS),
    )
    return report_document(CleanTables.build(raw), k)


def report_refresh_stream(
    spark: SparkSession, sources: dict[str, str], link_columns: list[str], paths: StreamPaths, k: int = 10
) -> None:
    """Append arriving raw rows of the five report inputs and rewrite the report after each batch.

    Each rewrite is a run folder of its own below ``<output>/reports``
    (see :func:`latest_report`), so no earlier report is ever deleted and a
    replayed batch after a restart only adds a newer one.
    ``sources`` maps each raw table name to the folder its files arrive in.
    Each input is its own stream with its own checkpoint; they run one after
    another so each rewrite of the report sees every batch stored before it.
    """
    staged = f"{paths.output}/staged"
    columns = {
        "patent_records": PATENT_COLUMNS,
        "inventor_rows": INVENTOR_COLUMNS,
        "locations": LOCATION_COLUMNS,
        "assignee_links": link_columns,
        "assignee_names": ASSIGNEE_NAME_COLUMNS,
    }
    for name, folder in sources.items():
        def store_and_refresh(batch: DataFrame, batch_id: int, name: str = name) -> None:
            batch.write.mode("overwrite").parquet(f"{staged}/{name}/batch={batch_id}")
            with new_run(spark, f"{paths.output}/reports") as run:
                export_json(staged_report(spark, staged, link_columns, k), f"{run}/{REPORT_NAME}")

        writer = (
            read_arriving(spark, folder, columns[name])
            .writeStream.option("checkpointLocation", f"{paths.checkpoint}/{name}")
            .foreachBatch(store_and_refresh)
        )
        _run(writer, available_now=True)


def latest_report(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete report written by :func:`report_refresh_stream`."""
    return read_report_json(spark, f"{latest_run(spark, f'{output}/reports')}/{REPORT_NAME}")
