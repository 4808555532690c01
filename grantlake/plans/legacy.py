"""The older file layout: flat entity files and a stored relationship table.

Inputs (exact column names):

* ``g_patent.tsv`` (patent_id, patent_title, patent_date) and
  ``g_patent_abstract.tsv`` (patent_id, patent_abstract);
* inventors: ``g_inventor_disambiguated.tsv``, else ``g_persistent_inventor.tsv``
  (inventor_id, name_first, name_last, optional country);
* companies: ``g_persistent_assignee.tsv``, else ``g_assignee_disambiguated.tsv``
  (assignee_id, organization);
* relationships: ``g_patent_inventor.tsv`` and ``g_patent_assignee.tsv`` when
  both exist, else the id lists of ``g_application.tsv``.

Entity tables are not consolidated, so an id may appear on several rows and a
patent may count once per spelling in the rankings. Reports first reduce them to
one row per id and spelling, so joins grow with the links only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.numbers import round_half_up
from grantlake.operators import builders as B
from grantlake.operators.cleaning import filter_year_range
from grantlake.operators.sentinels import UNKNOWN, UNKNOWN_ID
from grantlake.operators.topk import top_k_distinct
from grantlake.plans.dashboard import DEFAULT_MAX_YEAR, DEFAULT_MIN_YEAR, facts_dashboard
from grantlake.plans.report import ordered_list
from grantlake.sources.published import latest_run, new_run
from grantlake.sources.raw import resolve_abstracts, resolve_patents
from grantlake.sources.sinks import export_csv, export_json
from grantlake.sources.storage import new_work_dir, stage, temporary_work_dir
from grantlake.sources.tsv import scan_first_available

LEGACY_TABLES = ("patents", "inventors", "companies", "patent_relationships")
INVENTOR_FILES = ["g_inventor_disambiguated.tsv", "g_persistent_inventor.tsv"]
COMPANY_FILES = ["g_persistent_assignee.tsv", "g_assignee_disambiguated.tsv"]
PATENT_INVENTOR_FILE = "g_patent_inventor.tsv"
PATENT_ASSIGNEE_FILE = "g_patent_assignee.tsv"
APPLICATION_FILE = "g_application.tsv"
CSV_EXPORTS = {"patents": "clean_patents.csv", "inventors": "clean_inventors.csv", "companies": "clean_companies.csv"}


# Read row by row; all other files are joined.
FLAT_INPUTS = ("inventors", "companies")


def read_legacy_files(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Scans of the older-layout files: both link files, or else the application file; a missing required one fails."""

    def scan(names: list[str], required: bool = True) -> DataFrame | None:
        return scan_first_available(spark, raw_dir, names, required=required)

    files = {
        "patents": resolve_patents(scan(["g_patent.tsv"])),
        "abstracts": resolve_abstracts(scan(["g_patent_abstract.tsv"])),
        "inventors": scan(INVENTOR_FILES),
        "companies": scan(COMPANY_FILES),
    }
    pi = scan([PATENT_INVENTOR_FILE], required=False)
    pa = scan([PATENT_ASSIGNEE_FILE], required=False)
    if pi is not None and pa is not None:
        return files | {"patent_inventor": pi, "patent_assignee": pa}
    return files | {"applications": scan([APPLICATION_FILE])}


def build_legacy_tables(files: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four older-layout tables of :func:`read_legacy_files`, lazily; a missing column fails."""
    if "applications" in files:
        relationships = B.build_relationships_exploded(files["applications"], files["patents"])
    else:
        relationships = B.build_relationships_outer(files["patent_inventor"], files["patent_assignee"], files["patents"])
    return {
        "patents": B.build_patents_legacy(files["patents"], files["abstracts"]),
        "inventors": B.build_inventors_flat(files["inventors"]),
        "companies": B.build_companies_flat(files["companies"]),
        "patent_relationships": relationships,
    }


def legacy_ingest(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Write the four older-layout tables and three CSV exports; returns row counts per table."""
    files = read_legacy_files(spark, raw_dir)
    build_legacy_tables(files)  # a missing column fails here, before anything is written
    with temporary_work_dir(spark, "legacy-ingest") as work, new_run(spark, out_dir) as run:
        tables = build_legacy_tables({n: df if n in FLAT_INPUTS else stage(df, f"{work}/{n}") for n, df in files.items()})
        for name in LEGACY_TABLES:
            tables[name].write.parquet(f"{run}/{name}")
        for name, file_name in CSV_EXPORTS.items():
            export_csv(spark.read.parquet(f"{run}/{name}"), f"{run}/{file_name}")
    stored = read_legacy(spark, out_dir)
    parts = [stored[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in LEGACY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_legacy(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    run = latest_run(spark, out_dir)
    return {n: spark.read.parquet(f"{run}/{n}") for n in LEGACY_TABLES}


def _rank_by_name(rel: DataFrame, entity: DataFrame, id_col: str, out_name: str, k: int) -> DataFrame:
    named = rel.where(F.col(id_col) != F.lit(UNKNOWN_ID)).join(
        entity.select(id_col, F.col("name").alias(out_name)).distinct(), id_col
    )
    return top_k_distinct(named, out_name, "patent_id", k)


def legacy_report(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Total patents and the top inventors, companies and countries of the older layout, as one row."""
    p, inv, comp, rel = tables["patents"], tables["inventors"], tables["companies"], tables["patent_relationships"]
    spark = p.sparkSession
    top_inv = _rank_by_name(rel, inv, "inventor_id", "inventor_name", k)
    top_comp = _rank_by_name(rel, comp, "company_id", "company_name", k)
    countries = (
        rel.where(F.col("inventor_id") != F.lit(UNKNOWN_ID))
        .join(inv.select("inventor_id", "country").distinct(), "inventor_id")
        .where(F.col("country") != F.lit(UNKNOWN))
    )
    top_ctry = top_k_distinct(countries, "country", "patent_id", k)
    distinct_total = p.select(F.countDistinct("patent_id")).scalar().cast("double")
    top_ctry = top_ctry.withColumn(
        "share", round_half_up(F.try_divide(F.col("patent_count").cast("double") * F.lit(100.0), distinct_total), 2)
    )
    total = p.select(F.count(F.lit(1))).scalar()
    empty = "array<struct<name:string,patents:bigint>>"
    return spark.range(1).select(
        total.alias("total_patents"),
        F.coalesce(
            ordered_list(top_inv, [F.col("patent_count").desc(), F.col("inventor_name").asc()],
                         F.struct(F.col("inventor_name").alias("name"), F.col("patent_count").alias("patents"))),
            F.array().cast(empty),
        ).alias("top_inventors"),
        F.coalesce(
            ordered_list(top_comp, [F.col("patent_count").desc(), F.col("company_name").asc()],
                         F.struct(F.col("company_name").alias("name"), F.col("patent_count").alias("patents"))),
            F.array().cast(empty),
        ).alias("top_companies"),
        F.coalesce(
            ordered_list(top_ctry, [F.col("patent_count").desc(), F.col("country").asc()],
                         F.struct(F.col("country").alias("country"), F.col("share").alias("share"))),
            F.array().cast("array<struct<country:string,share:double>>"),
        ).alias("top_countries"),
    )


def legacy_report_export(tables: dict[str, DataFrame], out_dir: str, k: int = 10) -> DataFrame:
    """Write the older-layout report as ``patent_report.json``; returns the report row."""
    report = legacy_report(tables, k)
    export_json(report, f"{out_dir.rstrip('/')}/patent_report.json")
    return report


def legacy_facts(tables: dict[str, DataFrame], lo: int = DEFAULT_MIN_YEAR, hi: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Older dashboard facts: patents in range x relationships x inventors x companies, inner joins."""
    p = filter_year_range(tables["patents"], lo, hi)
    rel = tables["patent_relationships"].join(p.select("patent_id").hint("merge"), "patent_id", "left_semi")
    inv = tables["inventors"].select("inventor_id", F.col("name").alias("inventor_name"), "country")
    comp = tables["companies"].select("company_id", F.col("name").alias("company_name"))
    return p.join(rel.hint("merge"), "patent_id").join(inv, "inventor_id").join(comp, "company_id").select(
        "patent_id", "title", "filing_date", "year", "abstract", "inventor_name", "company_name", "country"
    )


def legacy_dashboard(tables: dict[str, DataFrame], lo: int = DEFAULT_MIN_YEAR, hi: int = DEFAULT_MAX_YEAR, k: int = 10) -> DataFrame:
    """Older dashboard rows ``(panel, label, value)``: no exclusion of unknown names or countries.

    Entity tables repeat an id once per raw row. Every figure counts distinct
    values, so each spelling of an id enters the joins once.
    """
    once = {
        "patents": tables["patents"],
        "patent_relationships": tables["patent_relationships"].distinct(),
        "inventors": tables["inventors"].select("inventor_id", "name", "country").distinct(),
        "companies": tables["companies"].select("company_id", "name").distinct(),
    }
    return facts_dashboard(legacy_facts(once, lo, hi), k)


def new_legacy_out_dir(spark: SparkSession) -> str:
    return new_work_dir(spark, "legacy")
