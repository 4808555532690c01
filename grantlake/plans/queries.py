"""The named analytical queries over the clean tables.

The relationship view pairs every inventor link with every assignee link of
the same patent, so its rows multiply.  Queries that only count distinct
patents per inventor-side key read the inventor links directly: every
inventor link appears in the view at least once with the same patent and
inventor, so the distinct counts are identical and the fan-out is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.numbers import round_half_up
from grantlake.operators.sentinels import UNKNOWN, UNKNOWN_ID
from grantlake.operators.topk import dense_count_rank, distinct_count, top_k, top_k_distinct
from grantlake.plans.tables import CleanTables

DETAIL_COLUMNS = ["patent_id", "title", "inventor_name", "company_name"]


def patent_relationships(t: CleanTables) -> DataFrame:
    """The relationship view: inventor links left-joined to assignee links on patent id."""
    pi = t.patent_inventor.select("patent_id", F.col("rel_id").alias("inventor_id"))
    return pi.join(t.patent_assignee.select("patent_id", "company_id"), "patent_id", "left")


def _named_inventor_links(t: CleanTables) -> DataFrame:
    """Inventor links (not 'UNKNOWN') with the inventor's name and country (inner join)."""
    links = t.patent_inventor.where(F.col("rel_id") != F.lit(UNKNOWN_ID))
    inv = t.inventors.select(F.col("inventor_id").alias("rel_id"), "name", "country")
    return links.join(inv, "rel_id")


def _detail_order() -> list:
    return [F.col(c).asc_nulls_first() for c in DETAIL_COLUMNS]


def _only(names: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Names of the linked ids alone; the semi-join moves below the aggregation that builds the names."""
    return names.join(links.select(key).distinct(), key, "left_semi")


def patent_details_left(t: CleanTables, limit: int = 100) -> DataFrame:
    """Sample of patents with inventor and company names, keeping patents lacking either.

    The output is the first ``limit`` rows in the order of all four columns.
    Left joins keep at least one row per patent row, so only the first
    ``limit`` patent rows by (patent_id, title) can contribute: they are taken
    first and only they are joined (the broadcast side holds ``limit`` rows).
    """
    first = top_k(t.dated_patents.select("patent_id", "title"), limit, [F.col("patent_id").asc_nulls_first(), F.col("title").asc_nulls_first()])
    ids = F.broadcast(first.select("patent_id").distinct())
    pi = t.patent_inventor.join(ids, "patent_id", "left_semi")
    pa = t.patent_assignee.join(ids, "patent_id", "left_semi")
    inv = t.inventors.select(F.col("inventor_id").alias("rel_id"), F.col("name").alias("inventor_name"))
    comp = t.companies.select("company_id", F.col("name").alias("company_name"))
    rows = (
        first.join(pi, "patent_id", "left")
        .join(pa, "patent_id", "left")
        .join(_only(inv, pi, "rel_id"), "rel_id", "left")
        .join(_only(comp, pa, "company_id"), "company_id", "left")
    )
    return top_k(rows.select(*DETAIL_COLUMNS), limit, _detail_order())


def patent_details_inner(t: CleanTables, limit: int = 100) -> DataFrame:
    """Sample of patents joined through the relationship view to named inventors and companies.

    A patent contributes rows only when it has a known inventor and a known
    owner.  Every known id of a link has its entry in the inventor or company
    table, so these patents are found from the links alone; the first ``limit``
    of them by (patent_id, title) are taken, and only they are joined to names.
    """
    inv = t.inventors.select(F.col("inventor_id").alias("rel_id"), F.col("name").alias("inventor_name"))
    comp = t.companies.select("company_id", F.col("name").alias("company_name"))
    pi = t.inventor_links.where(F.col("rel_id") != F.lit(UNKNOWN_ID))
    pa = t.company_links.where(F.col("company_id") != F.lit(UNKNOWN_ID))
    qualifying = (
        t.dated_patents.select("patent_id", "title")
        .join(pi.select("patent_id"), "patent_id", "left_semi")
        .join(pa.select("patent_id"), "patent_id", "left_semi")
    )
    first = top_k(qualifying, limit, [F.col("patent_id").asc_nulls_first(), F.col("title").asc_nulls_first()])
    ids = F.broadcast(first.select("patent_id").distinct())
    pi = t.patent_inventor.join(ids, "patent_id", "left_semi")
    pa = t.patent_assignee.join(ids, "patent_id", "left_semi")
    rows = (
        first.join(pi, "patent_id")
        .join(pa, "patent_id")
        .join(_only(inv, pi, "rel_id"), "rel_id")
        .join(_only(comp, pa, "company_id"), "company_id")
    )
    return top_k(rows.select(*DETAIL_COLUMNS), limit, _detail_order())


def inventor_name_counts(t: CleanTables) -> DataFrame:
    """Distinct patents per inventor name (namesakes merged), 'UNKNOWN' links excluded."""
    return distinct_count(_named_inventor_links(t), "name", "patent_id").withColumnRenamed("name", "inventor_name")


def top_inventors_by_name(t: CleanTables, k: int = 10) -> DataFrame:
    """The ``k`` inventor names with the most distinct patents, ties by name."""
    return top_k(inventor_name_counts(t), k, [F.col("patent_count").desc(), F.col("inventor_name").asc()])


def top_companies_by_name(t: CleanTables, k: int = 10) -> DataFrame:
    """The ``k`` company spellings with the most distinct patents, via the relationship view.

    The view holds an assignee link only when its patent has an inventor
    link, which is a semi-join; each spelling of the owner counts the patent.
    """
    pa = t.patent_assignee.where(F.col("company_id") != F.lit(UNKNOWN_ID)).join(
        t.patent_inventor.select("patent_id"), "patent_id", "left_semi"
    )
    named = pa.join(t.companies.select("company_id", F.col("name").alias("company_name")), "company_id")
    counts = distinct_count(named, "company_name", "patent_id")
    return top_k(counts, k, [F.col("patent_count").desc(), F.col("company_name").asc()])


def distinct_patent_total(t: CleanTables):
    """Scalar subquery: number of distinct patent ids in the patent table."""
    return t.dated_patents.select(F.countDistinct("patent_id")).scalar()


def top_countries_share(t: CleanTables, k: int = 10) -> DataFrame:
    """The ``k`` inventor countries by distinct patents with their share of all distinct patents.

    share = count * 100 / distinct patents, in double, rounded to 2 decimals
    with halves away from zero.  A patent counts once per inventor country.
    """
    links = _named_inventor_links(t).where(F.col("country") != F.lit(UNKNOWN))
    top = top_k_distinct(links, "country", "patent_id", k)
    share = F.try_divide(F.col("patent_count").cast("double") * F.lit(100.0), distinct_patent_total(t).cast("double"))
    return top.select("country", "patent_count", round_half_up(share, 2).alias("share_percent")).orderBy(
        F.col("patent_count").desc(), F.col("country").asc()
    )


def patents_per_year(t: CleanTables) -> DataFrame:
    """Patent rows per non-NULL grant year, ascending."""
    return (
        t.dated_patents.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy("year")
    )


def inventor_patent_counts(t: CleanTables) -> DataFrame:
    """Distinct patents per inventor link id, 'UNKNOWN' included."""
    return distinct_count(t.patent_inventor, "rel_id", "patent_id")


def prolific_by_country(t: CleanTables, threshold: int, count_name: str, total_name: str) -> DataFrame:
    """Per country: inventors with more than ``threshold`` distinct patents and their patents summed."""
    counts = inventor_patent_counts(t).where((F.col("rel_id") != F.lit(UNKNOWN_ID)) & (F.col("patent_count") > F.lit(threshold)))
    with_country = counts.join(t.inventors.select(F.col("inventor_id").alias("rel_id"), "country"), "rel_id")
    return (
        with_country.groupBy("country")
        .agg(F.countDistinct("rel_id").alias(count_name), F.sum("patent_count").cast("bigint").alias(total_name))
        .orderBy(F.col(count_name).desc(), F.col("country").asc())
    )


def prolific_inventors_by_country(t: CleanTables, threshold: int = 100) -> DataFrame:
    """Per country: inventors with more than ``threshold`` distinct patents, and their patents summed."""
    return prolific_by_country(t, threshold, "num_prolific_inventors", "total_patents_by_them")


def rank_inventors_by_name(t: CleanTables) -> DataFrame:
    """Every inventor name with its distinct patents and a gapped rank (ties share a rank)."""
    ranked = dense_count_rank(inventor_name_counts(t), "patent_count", "rank")
    return ranked.select("inventor_name", "patent_count", "rank").orderBy("rank", "inventor_name")
