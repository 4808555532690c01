"""Report rankings: read the link tables directly and group by id.

Unlike the named queries (which group by name through the relationship
view) these rank ids, then look names up for the k winners only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.numbers import round_half_even
from grantlake.operators.joins import join_split_sentinel
from grantlake.operators.sentinels import UNKNOWN
from grantlake.operators.topk import lookup_small, numbered, top_k, top_k_distinct
from grantlake.plans.queries import prolific_by_country
from grantlake.plans.tables import CleanTables

REPORT_SCHEMA = (
    "total_patents bigint, "
    "top_inventors array<struct<name:string,patents:bigint>>, "
    "top_companies array<struct<name:string,patents:bigint>>, "
    "top_countries array<struct<country:string,share:double>>"
)


def total_patents(t: CleanTables) -> DataFrame:
    """Row count of the patent table, undated patents included."""
    return t.dated_patents.agg(F.count(F.lit(1)).alias("total"))


def top_k_distinct_per_group(df: DataFrame, group_col: str, value_col: str, k: int = 10) -> DataFrame:
    """Generic exact distinct count per group, then the top ``k`` (ties by group ascending)."""
    return top_k_distinct(df, group_col, value_col, k)


def _top_inventor_ids(t: CleanTables, k: int) -> DataFrame:
    top = top_k_distinct(t.patent_inventor, "rel_id", "patent_id", k)
    names = t.inventors.select(F.col("inventor_id").alias("rel_id"), F.col("name").alias("inventor_name"))
    return lookup_small(top, names, "rel_id")


def top_inventors_by_id(t: CleanTables, k: int = 10) -> DataFrame:
    """The ``k`` inventor ids with most distinct patents (ties by id), shown with their names."""
    return (
        _top_inventor_ids(t, k)
        .orderBy(F.col("patent_count").desc(), F.col("rel_id").asc())
        .select("inventor_name", "patent_count")
    )


def top_inventors_numbered(t: CleanTables, k: int = 10) -> DataFrame:
    """:func:`top_inventors_by_id` with positions 1..n; ties get consecutive numbers."""
    ranked = numbered(_top_inventor_ids(t, k), [F.col("patent_count").desc(), F.col("rel_id").asc()], "rank")
    return ranked.orderBy("rank").select("inventor_name", "patent_count", "rank")


def _top_company_rows(t: CleanTables, k: int) -> DataFrame:
    top = top_k_distinct(t.patent_assignee, "company_id", "patent_id", k)
    names = t.companies.select("company_id", F.col("name").alias("company_name"))
    return lookup_small(top, names, "company_id")


def _company_order() -> list[Column]:
    return [F.col("patent_count").desc(), F.col("company_id").asc(), F.col("company_name").asc_nulls_first()]


def top_companies_by_id(t: CleanTables, k: int = 10) -> DataFrame:
    """The ``k`` company ids by distinct patents, one row per printed spelling of each."""
    return _top_company_rows(t, k).orderBy(*_company_order()).select("company_name", "patent_count")


def country_share_of_total(t: CleanTables, k: int = 10) -> DataFrame:
    """The ``k`` inventor countries by distinct patents, with their share of all patent rows.

    share = count / total rows * 100 in double, then rounded to 2 decimals by
    rounding the value x 100 with halves to even.
    """
    links = join_split_sentinel(
        t.patent_inventor, t.inventors.select(F.col("inventor_id").alias("rel_id"), "country"), "rel_id"
    ).where(F.col("country") != F.lit(UNKNOWN))
    top = top_k_distinct(links, "country", "patent_id", k)
    total = t.patents.select(F.count(F.lit(1))).scalar()
    pct = F.try_divide(F.col("patent_count").cast("double"), total.cast("double")) * F.lit(100.0)
    return top.select("country", "patent_count", round_half_even(pct, 2).alias("share_percent")).orderBy(
        F.col("patent_count").desc(), F.col("country").asc()
    )


def prolific_summary(t: CleanTables, threshold: int = 100) -> DataFrame:
    """Report form of the prolific-inventor summary: ``(country, num_prolific, total_patents)``."""
    return prolific_by_country(t, threshold, "num_prolific", "total_patents")


def ordered_list(df: DataFrame, order: list[Column], item: Column) -> Column:
    """Scalar subquery: the rows of a small ``df`` as an ordered array of ``item`` structs."""
    positioned = numbered(df, order, "_pos")
    agg = positioned.agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), item.alias("_item")))).alias("_l"))
    return agg.select(F.transform("_l", lambda x: x["_item"])).scalar()


def report_document(t: CleanTables, k: int = 10) -> DataFrame:
    """One nested row: total patents and the first ``k`` inventors, companies and countries.

    Every list is built from a k-row result, so only bounded data is gathered.
    """
    spark: SparkSession = t.patents.sparkSession
    inv = _top_inventor_ids(t, k)
    comp = _top_company_rows(t, k)
    comp = top_k(comp, k, _company_order())
    ctry = country_share_of_total(t, k)
    total = t.patents.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        total.alias("total_patents"),
        _or_empty(ordered_list(inv, [F.col("patent_count").desc(), F.col("rel_id").asc()],
                               F.struct(F.col("inventor_name").alias("name"), F.col("patent_count").alias("patents"))),
                  "struct<name:string,patents:bigint>").alias("top_inventors"),
        _or_empty(ordered_list(comp, _company_order(),
                               F.struct(F.col("company_name").alias("name"), F.col("patent_count").alias("patents"))),
                  "struct<name:string,patents:bigint>").alias("top_companies"),
        _or_empty(ordered_list(ctry, [F.col("patent_count").desc(), F.col("country").asc()],
                               F.struct(F.col("country").alias("country"), F.col("share_percent").alias("share"))),
                  "struct<country:string,share:double>").alias("top_countries"),
    )


def _or_empty(c: Column, element: str) -> Column:
    return F.coalesce(c, F.array().cast(f"array<{element}>"))
