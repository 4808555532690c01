"""Year-range analytics for the dashboard.

The dashboard's fact rows pair each patent in the range with each of its
inventors and each of its owners' spellings, so they multiply.  The fact
table itself is available (:func:`patent_facts`), but the metrics and
rankings are computed from its two independent sides instead:

* the inventor side: each in-range patent with each inventor name and
  country (or 'Unknown Inventor' / 'Unknown' when it has none);
* the company side: each in-range patent with each company spelling (or
  'Unknown Assignee').

Every patent has at least one row on each side, so the set of
(patent, inventor_name, country) values of the facts equals the inventor side
and likewise for companies: distinct counts over a side equal distinct counts
over the facts, without ever building the product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlake.functions.numbers import percent_text, round_half_even
from grantlake.operators.cleaning import filter_year_range
from grantlake.operators.joins import join_split_sentinel
from grantlake.operators.sentinels import UNKNOWN, UNKNOWN_ASSIGNEE, UNKNOWN_INVENTOR
from grantlake.operators.topk import top_k, top_k_distinct
from grantlake.plans.tables import CleanTables

DEFAULT_MIN_YEAR = 1976
DEFAULT_MAX_YEAR = 2024

FACT_COLUMNS = ["patent_id", "title", "year", "inventor_name", "company_name", "country"]


def year_bounds(t: CleanTables) -> DataFrame:
    """Smallest and largest grant year; 1976 and 2024 when no patent has a year."""
    return t.dated_patents.agg(
        F.coalesce(F.min("year"), F.lit(DEFAULT_MIN_YEAR)).cast("int").alias("min_year"),
        F.coalesce(F.max("year"), F.lit(DEFAULT_MAX_YEAR)).cast("int").alias("max_year"),
    )


def in_years(patents: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Patents within the given years; an open end reaches to the first or last year, undated ones never qualify."""
    if lo is not None:
        patents = patents.where(F.col("year") >= lo)
    if hi is not None:
        patents = patents.where(F.col("year") <= hi)
    return patents.where(F.col("year").isNotNull())


def patents_in_range(t: CleanTables, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return in_years(t.dated_patents.select("patent_id", "title", "year"), lo, hi)


def _with_inventors(t: CleanTables, patents: DataFrame) -> DataFrame:
    """Each patent row with each of its inventors' ``inventor_name`` and ``country`` (or one row without any)."""
    inv = t.inventors.select(F.col("inventor_id").alias("rel_id"), F.col("name").alias("_name"), F.col("country").alias("_country"))
    rows = join_split_sentinel(patents.join(t.inventor_links, "patent_id", "left"), inv, "rel_id", "left")
    return rows.select(
        *patents.columns,
        F.coalesce("_name", F.lit(UNKNOWN_INVENTOR)).alias("inventor_name"),
        F.coalesce("_country", F.lit(UNKNOWN)).alias("country"),
    )


def _with_companies(t: CleanTables, patents: DataFrame) -> DataFrame:
    """Each patent row with each owner spelling as ``company_name`` (or one row without any)."""
    comp = t.companies.select("company_id", F.col("name").alias("_name"))
    rows = join_split_sentinel(patents.join(t.company_links, "patent_id", "left"), comp, "company_id", "left")
    return rows.select(*patents.columns, F.coalesce("_name", F.lit(UNKNOWN_ASSIGNEE)).alias("company_name"))


def inventor_side(t: CleanTables, patents: DataFrame) -> DataFrame:
    """``(patent_id, inventor_name, country)`` per patent row and inventor link (or one empty match)."""
    return _with_inventors(t, patents.select("patent_id"))


def company_side(t: CleanTables, patents: DataFrame) -> DataFrame:
    """``(patent_id, company_name)`` per patent row, assignee link and spelling (or one empty match)."""
    return _with_companies(t, patents.select("patent_id"))


def patent_facts(t: CleanTables, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Fact rows for a year range: each patent x inventor x owner spelling, sentinels filled."""
    return _with_companies(t, _with_inventors(t, patents_in_range(t, lo, hi))).select(*FACT_COLUMNS)


def _metrics(p: DataFrame, inventors: DataFrame, companies: DataFrame) -> DataFrame:
    spark: SparkSession = p.sparkSession
    n_pat = p.select(F.countDistinct("patent_id")).scalar()
    n_inv = inventors.select(F.countDistinct("inventor_name")).scalar()
    n_comp = companies.select(F.countDistinct("company_name")).scalar()
    return spark.range(1).select(
        n_pat.alias("total_patents"), n_inv.alias("unique_inventors"), n_comp.alias("unique_companies")
    )


def summary_metrics(t: CleanTables, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Distinct patents, inventor names and company names of the range's facts (sentinels count)."""
    p = patents_in_range(t, lo, hi)
    return _metrics(p, inventor_side(t, p), company_side(t, p))


def approx_summary_metrics(t: CleanTables, lo: int | None = None, hi: int | None = None, log2_registers: int = 16) -> DataFrame:
    """As :func:`summary_metrics` with HyperLogLog estimates.

    Each estimate shuffles one fixed-size sketch per partition instead of every
    distinct value. With the default 2^16 registers the standard error is below
    0.4 percent, so 2 percent is five standard errors.
    """
    p = patents_in_range(t, lo, hi)
    spark: SparkSession = p.sparkSession

    def est(df: DataFrame, c: str):
        return df.select(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_registers)), F.lit(0)).cast("double")).scalar()

    return spark.range(1).select(
        est(p, "patent_id").alias("total_patents"),
        est(inventor_side(t, p), "inventor_name").alias("unique_inventors"),
        est(company_side(t, p), "company_name").alias("unique_companies"),
    )


def _top_inventors(side: DataFrame, k: int) -> DataFrame:
    return top_k_distinct(side.where(F.col("inventor_name") != F.lit(UNKNOWN_INVENTOR)), "inventor_name", "patent_id", k)


def _top_countries(side: DataFrame, k: int) -> DataFrame:
    return top_k_distinct(side.where(F.col("country") != F.lit(UNKNOWN)), "country", "patent_id", k)


def _per_year(p: DataFrame) -> DataFrame:
    return p.groupBy("year").agg(F.countDistinct("patent_id").alias("patent_count")).orderBy("year")


def range_top_inventors(t: CleanTables, lo: int | None = None, hi: int | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` inventor names by distinct patents in the range; 'Unknown Inventor' excluded."""
    return _top_inventors(inventor_side(t, patents_in_range(t, lo, hi)), k)


def range_top_countries(t: CleanTables, lo: int | None = None, hi: int | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` inventor countries by distinct patents in the range; 'Unknown' excluded."""
    return _top_countries(inventor_side(t, patents_in_range(t, lo, hi)), k)


def share_of_top(top: DataFrame, label: str = "country", count: str = "patent_count") -> DataFrame:
    """Each row's share of the rows' total as text with one decimal and '%'.

    Only for a bounded top-k input: the total is a window over all its rows.
    """
    total = F.sum(count).over(Window.partitionBy())
    pct = F.col(count).cast("double") / total.cast("double") * F.lit(100.0)
    return top.select(
        F.col(label).alias("Country"), F.col(count).alias("Patents"), percent_text(round_half_even(pct, 1), 1).alias("Share")
    ).orderBy(F.col("Patents").desc(), F.col("Country").asc())


def range_country_share_text(t: CleanTables, lo: int | None = None, hi: int | None = None, k: int = 10) -> DataFrame:
    return share_of_top(range_top_countries(t, lo, hi, k))


def range_patents_per_year(t: CleanTables, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Distinct patents per year within the range, ascending."""
    return _per_year(patents_in_range(t, lo, hi))


def patent_facts_inner(t: CleanTables, lo: int = DEFAULT_MIN_YEAR, hi: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Older dashboard facts: all patent columns with inventor and company names by inner joins."""
    p = filter_year_range(t.patents, lo, hi)
    inv = t.inventors.select(F.col("inventor_id").alias("rel_id"), F.col("name").alias("inventor_name"), "country")
    comp = t.companies.select("company_id", F.col("name").alias("company_name"))
    pi = t.patent_inventor.join(p.select("patent_id"), "patent_id", "left_semi").join(inv, "rel_id")
    pa = t.patent_assignee.join(p.select("patent_id"), "patent_id", "left_semi").join(comp, "company_id")
    return p.join(pi, "patent_id").join(pa, "patent_id").select(
        "patent_id", "title", "filing_date", "year", "abstract", "inventor_name", "company_name", "country"
    )


def _panel(df: DataFrame, panel: str, label: Column, value: Column) -> DataFrame:
    return df.select(F.lit(panel).alias("panel"), label.cast("string").alias("label"), value.cast("bigint").alias("value"))


def dashboard_view(t: CleanTables, lo: int | None = None, hi: int | None = None, k: int = 10) -> DataFrame:
    """Every number of the dashboard for a range as ``(panel, label, value)`` rows.

    The in-range patents and the inventor and company sides are built once
    and shared by all panels, so identical sub-plans reuse their exchanges.
    """
    p = patents_in_range(t, lo, hi)
    inventors = inventor_side(t, p)
    m = _metrics(p, inventors, company_side(t, p))
    metrics = m.select(
        F.explode(
            F.array(
                F.struct(F.lit("total_patents").alias("l"), F.col("total_patents").alias("v")),
                F.struct(F.lit("unique_inventors").alias("l"), F.col("unique_inventors").alias("v")),
                F.struct(F.lit("unique_companies").alias("l"), F.col("unique_companies").alias("v")),
            )
        ).alias("m")
    )
    return (
        _panel(metrics, "metrics", F.col("m.l"), F.col("m.v"))
        .unionByName(_panel(_top_inventors(inventors, k), "top_inventors", F.col("inventor_name"), F.col("patent_count")))
        .unionByName(_panel(_top_countries(inventors, k), "top_countries", F.col("country"), F.col("patent_count")))
        .unionByName(_panel(_per_year(p), "per_year", F.col("year"), F.col("patent_count")))
    )


def facts_dashboard(facts: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard rows computed straight from a fact table (older layout: no exclusions).

    Rankings include every name and country value, sentinels too; ties by
    label ascending.
    """
    metrics = facts.agg(
        F.countDistinct("patent_id").alias("total_patents"),
        F.countDistinct("inventor_name").alias("unique_inventors"),
        F.countDistinct("company_name").alias("unique_companies"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("total_patents").alias("l"), F.col("total_patents").alias("v")),
                F.struct(F.lit("unique_inventors").alias("l"), F.col("unique_inventors").alias("v")),
                F.struct(F.lit("unique_companies").alias("l"), F.col("unique_companies").alias("v")),
            )
        ).alias("m")
    )
    inv = top_k_distinct(facts, "inventor_name", "patent_id", k)
    ctry = top_k_distinct(facts, "country", "patent_id", k)
    per_year = facts.groupBy("year").agg(F.countDistinct("patent_id").alias("patent_count"))
    return (
        _panel(metrics, "metrics", F.col("m.l"), F.col("m.v"))
        .unionByName(_panel(inv, "top_inventors", F.col("inventor_name"), F.col("patent_count")))
        .unionByName(_panel(ctry, "top_countries", F.col("country"), F.col("patent_count")))
        .unionByName(_panel(per_year, "per_year", F.col("year"), F.col("patent_count")))
    )


__all__ = [
    "year_bounds",
    "patent_facts",
    "summary_metrics",
    "approx_summary_metrics",
    "range_top_inventors",
    "range_top_countries",
    "share_of_top",
    "range_country_share_text",
    "range_patents_per_year",
    "patent_facts_inner",
    "dashboard_view",
    "facts_dashboard",
    "top_k",
]
