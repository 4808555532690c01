"""Data-quality audits and derived analytics over raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.dates import parse_grant_date
from grantlake.functions.missing import is_missing
from grantlake.operators.builders import build_inventors, canonical_company_names, dated_patents
from grantlake.operators.joins import join_split_sentinel
from grantlake.operators.sentinels import UNKNOWN, UNKNOWN_ID
from grantlake.operators.topk import distinct_count, lookup_small, top_k, top_k_distinct
from grantlake.plans.queries import patents_per_year
from grantlake.plans.report import total_patents
from grantlake.plans.tables import CleanTables
from grantlake.sources.raw import RawTables


def parse_patent_dates(patents: DataFrame) -> DataFrame:
    """``(patent_id, patent_date, filing_date)``: raw date text and its parsed date."""
    return patents.select("patent_id", "patent_date", parse_grant_date("patent_date").alias("filing_date"))


def derive_patent_year(patents: DataFrame) -> DataFrame:
    """``(patent_id, filing_date, year)``."""
    return dated_patents(patents).select("patent_id", "filing_date", "year")


def repeated_patent_ids(patents: DataFrame) -> DataFrame:
    """``(patent_id, occurrences)`` for every patent id on more than one row."""
    return (
        patents.where(F.col("patent_id").isNotNull())
        .groupBy("patent_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def bad_patent_dates(patents: DataFrame) -> DataFrame:
    """Patent rows whose date is present but unreadable: ``(patent_id, patent_date)`` with the raw text.

    ``patents`` holds the raw date text (missing tokens not yet NULL).
    """
    present = ~is_missing("patent_date")
    return patents.where(present & parse_grant_date("patent_date").isNull()).select("patent_id", "patent_date")


def country_patents_per_year(t: CleanTables) -> DataFrame:
    """Distinct patents per inventor country and grant year ('Unknown' country and undated excluded)."""
    links = join_split_sentinel(t.patent_inventor, t.inventors.select(F.col("inventor_id").alias("rel_id"), "country"), "rel_id")
    dated = t.patents.select("patent_id", "year").where(F.col("year").isNotNull())
    rows = links.where(F.col("country") != F.lit(UNKNOWN)).join(dated, "patent_id")
    return rows.groupBy("country", "year").agg(F.countDistinct("patent_id").alias("patent_count"))


def company_patents_per_year(t: CleanTables) -> DataFrame:
    """Distinct patents per company id and grant year: each owner's trend ('UNKNOWN' and undated excluded)."""
    links = t.patent_assignee.where(F.col("company_id") != F.lit(UNKNOWN_ID))
    dated = t.patents.select("patent_id", "year").where(F.col("year").isNotNull())
    return links.join(dated, "patent_id").groupBy("company_id", "year").agg(F.countDistinct("patent_id").alias("patent_count"))


def inventor_first_last_year(t: CleanTables) -> DataFrame:
    """Per inventor link id ('UNKNOWN' excluded): first and last grant year and distinct dated patents.

    One aggregation keyed by id after a join on patent id; min and max combine
    map-side, and the distinct count is keyed on (id, patent) first.
    """
    links = t.patent_inventor.where(F.col("rel_id") != F.lit(UNKNOWN_ID))
    dated = t.patents.select("patent_id", "year").where(F.col("year").isNotNull())
    return (
        links.join(dated, "patent_id")
        .groupBy(F.col("rel_id").alias("inventor_id"))
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.countDistinct("patent_id").alias("patent_count"),
        )
    )


def inventor_name_conflicts(raw: RawTables) -> DataFrame:
    """Inventor ids whose rows spell the first or last name in more than one way, with the chosen name."""
    rows = raw.inventors.where(F.col("inventor_id").isNotNull())
    spell = rows.groupBy("inventor_id").agg(
        F.countDistinct("name_first").alias("first_spellings"), F.countDistinct("name_last").alias("last_spellings")
    ).where((F.col("first_spellings") > 1) | (F.col("last_spellings") > 1))
    names = build_inventors(raw.inventors, raw.locations).select("inventor_id", "name")
    return spell.join(names, "inventor_id").select("inventor_id", "first_spellings", "last_spellings", "name")


def namesake_inventor_names(t: CleanTables) -> DataFrame:
    """Names held by two or more inventor ids, with the number of ids."""
    return (
        t.inventors.where(F.col("inventor_id").isNotNull())
        .groupBy("name")
        .agg(F.countDistinct("inventor_id").alias("inventor_count"))
        .where(F.col("inventor_count") >= 2)
    )


def company_spelling_counts(t: CleanTables) -> DataFrame:
    """Company ids printed under more than one spelling, with the number of spellings."""
    return (
        t.companies.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("spelling_count"))
        .where(F.col("spelling_count") >= 2)
    )


def link_integrity_audit(raw: RawTables, t: CleanTables) -> DataFrame:
    """Rows read, kept, dropped (unknown patent) and kept with an 'UNKNOWN' id, per link source.

    Each side is one aggregation over a left join of the raw rows to the known
    patent ids (deduplicated first so the raw multiplicities are preserved).
    """
    known = t.known_patent_ids.distinct().withColumn("_known", F.lit(True))

    def audit(name: str, df: DataFrame, id_col: str) -> DataFrame:
        j = df.select("patent_id", id_col).join(known, "patent_id", "left")
        kept = F.col("_known").isNotNull()
        return j.agg(
            F.lit(name).alias("source"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(kept, 1)).alias("rows_kept"),
            F.count(F.when(~kept, 1)).alias("rows_dropped"),
            F.count(F.when(kept & (F.coalesce(F.col(id_col), F.lit(UNKNOWN_ID)) == F.lit(UNKNOWN_ID)), 1)).alias("unknown_ids"),
        )

    return audit("patent_inventor", raw.inventors, "inventor_id").unionByName(
        audit("patent_assignee", raw.assignee_links, "company_id")
    )


def yearly_total_reconcile(t: CleanTables) -> DataFrame:
    """Total patents, the sum of the yearly counts and the undated rows: total = dated + undated."""
    spark: SparkSession = t.patents.sparkSession
    total = total_patents(t).select("total").scalar()
    dated = patents_per_year(t).select(F.coalesce(F.sum("patent_count"), F.lit(0)).cast("bigint")).scalar()
    undated = t.patents.where(F.col("year").isNull()).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        total.alias("total_patents"), dated.alias("dated_patents"), undated.alias("undated_patents")
    )


def top_companies_canonical(raw: RawTables, t: CleanTables, k: int = 10) -> DataFrame:
    """Top ``k`` company ids by distinct patents, each once under its most frequent spelling."""
    top = top_k_distinct(t.patent_assignee, "company_id", "patent_id", k)
    names = canonical_company_names(raw.assignee_links, raw.assignee_names).select(
        "company_id", F.col("name").alias("company_name")
    )
    return lookup_small(top, names, "company_id").select("company_id", "company_name", "patent_count").orderBy(
        F.col("patent_count").desc(), F.col("company_id").asc()
    )


def distinct_count_by_inventor(t: CleanTables) -> DataFrame:
    """Exact distinct patents per inventor link id."""
    return distinct_count(t.patent_inventor, "rel_id", "patent_id")


def approx_top_inventors_by_id(t: CleanTables, k: int = 10) -> DataFrame:
    """Top ``k`` inventor link ids by distinct patents, answered from a pruned candidate set.

    1. Row counts per id (a combinable count, no distinct) bound each id's
       distinct count from above.
    2. The k ids with the most rows get exact distinct counts; the smallest of
       those is a lower bound L of the true k-th count.
    3. Only ids with at least L rows can be in the top k; their exact distinct
       counts are computed and ranked.

    The answer is exact (so within any error allowance) while the distinct
    aggregation runs only over the few heavy ids.  Counts are returned as
    double estimates.
    """
    links = t.patent_inventor
    rows = links.groupBy("rel_id").agg(F.count(F.lit(1)).alias("_rows"))
    seed_ids = top_k(rows, k, [F.col("_rows").desc(), F.col("rel_id").asc()]).select("rel_id")
    seed = distinct_count(links.join(F.broadcast(seed_ids), "rel_id", "left_semi"), "rel_id", "patent_id")
    lower = seed.select(F.min("patent_count")).scalar()
    candidates = rows.where(F.col("_rows") >= F.coalesce(lower, F.lit(0))).select("rel_id")
    exact = distinct_count(links.join(candidates, "rel_id", "left_semi"), "rel_id", "patent_id")
    best = top_k(exact, k, [F.col("patent_count").desc(), F.col("rel_id").asc()])
    return best.select(F.col("rel_id").alias("inventor_id"), F.col("patent_count").cast("double").alias("patent_count"))


__all__ = [
    "parse_patent_dates",
    "derive_patent_year",
    "repeated_patent_ids",
    "bad_patent_dates",
    "country_patents_per_year",
    "company_patents_per_year",
    "inventor_first_last_year",
    "inventor_name_conflicts",
    "namesake_inventor_names",
    "company_spelling_counts",
    "link_integrity_audit",
    "yearly_total_reconcile",
    "top_companies_canonical",
    "approx_top_inventors_by_id",
    "UNKNOWN_ID",
]


def trends_by_component(patents: DataFrame, links: DataFrame, components: DataFrame) -> DataFrame:
    """``(component_id, year, patent_count)``: one trend for all ids of a renamed owner.

    A company id without a printed spelling is its own component. A patent owned
    by several ids of one component counts once.
    """
    dated = patents.where(F.col("year").isNotNull()).select("patent_id", "year")
    owned = links.where(F.col("company_id") != F.lit(UNKNOWN_ID)).select("patent_id", "company_id").distinct()
    named = owned.join(components, "company_id", "left").select("patent_id", F.coalesce("component_id", "company_id").alias("component_id"))
    # Distinct first, so a component that owns very many patents is counted by many tasks.
    counted = named.distinct().join(dated, "patent_id").select("component_id", "year", "patent_id").distinct()
    return counted.groupBy("component_id", "year").agg(F.count(F.lit(1)).alias("patent_count"))
