"""Builders of the five clean tables (and the older flat layout) from resolved raw frames.

Inputs are the resolved frames of :mod:`grantlake.sources.raw`: canonical
column names, missing tokens already NULL.

Scale notes.  All joins are equi-joins on ids.  Sides that grow with the number
of patents ask for a merge join: the size of a few columns of a well compressed
file is estimated far too low, and the whole side would go through the driver to
every executor.  Catalyst picks the other joins.
Aggregates (``max``, ``distinct``) combine map-side before the shuffle, so a
hot id (one inventor or company holding a large share of rows) collapses to
one row per partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.dates import grant_year, parse_grant_date
from grantlake.functions.missing import null_if_missing
from grantlake.functions.names import join_name_parts
from grantlake.operators.cleaning import explode_id_lists
from grantlake.sources.columns import MissingColumnError
from grantlake.operators.sentinels import NO_ABSTRACT, UNKNOWN, UNKNOWN_ASSIGNEE, UNKNOWN_ID

PATENT_COLUMNS = ["patent_id", "title", "filing_date", "year", "abstract"]


def dated_patents(patents: DataFrame) -> DataFrame:
    """``(patent_id, title, patent_date, filing_date, year)`` from resolved patent rows."""
    return patents.select(
        "patent_id",
        "title",
        "patent_date",
        parse_grant_date("patent_date").alias("filing_date"),
    ).withColumn("year", grant_year("filing_date"))


def build_patents(patents: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Clean patent table: parsed date, its year and the abstract (left join by id).

    A patent without an abstract row, or whose abstract is missing, gets
    ``'No abstract available'``.  Abstract rows of unknown patents drop out.
    """
    p = dated_patents(patents).drop("patent_date")
    a = abstracts.select("patent_id", "abstract")
    return p.join(a, "patent_id", "left").select(
        "patent_id", "title", "filing_date", "year", F.coalesce("abstract", F.lit(NO_ABSTRACT)).alias("abstract")
    )


def build_patents_legacy(patents: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Older-layout patent table: as :func:`build_patents`, missing titles become 'Unknown'."""
    return build_patents(patents, abstracts).select(
        "patent_id", F.coalesce("title", F.lit(UNKNOWN)).alias("title"), "abstract", "filing_date", "year"
    )


def _inventor_rows(inventors: DataFrame, locations: DataFrame | None) -> DataFrame:
    rows = inventors.select("inventor_id", "name_first", "name_last", "location_id")
    if locations is None:
        return rows.withColumn("country", F.lit(None).cast("string"))
    loc = locations.select("location_id", "country")
    return rows.join(loc, "location_id", "left")


def inventor_parts(inventors: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Per inventor id (missing ids together as NULL): greatest first name, last name and country.

    These partial maxima are associative, so they are also the state used to
    merge later batches into an existing inventor table.
    """
    return _inventor_rows(inventors, locations).groupBy("inventor_id").agg(
        F.max("name_first").alias("name_first"),
        F.max("name_last").alias("name_last"),
        F.max("country").alias("country"),
    )


def render_inventors(parts: DataFrame) -> DataFrame:
    """``(inventor_id, name, country)`` from per-id maxima."""
    return parts.select(
        "inventor_id",
        join_name_parts("name_first", "name_last").alias("name"),
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
    )


def build_inventors(inventors: DataFrame, locations: DataFrame | None) -> DataFrame:
    """One row per inventor id with its name and country.

    First name, last name and country are independent maxima over the id's
    rows (by code point), so the name may combine parts of different rows.
    Country comes from a left join to locations; without locations it is
    'Unknown'.
    """
    return render_inventors(inventor_parts(inventors, locations))


def build_inventors_no_location(inventors: DataFrame) -> DataFrame:
    """As :func:`build_inventors` when no location data exists: country is 'Unknown'."""
    return build_inventors(inventors, None)


def company_name_candidates(links: DataFrame, names: DataFrame) -> DataFrame:
    """``(company_id, organization)`` for each link/name pair on the same owner slot.

    Inner join on ``(patent_id, assignee_sequence)``; names without an
    organization drop out; nothing is deduplicated.
    """
    n = names.where(F.col("organization").isNotNull()).select("patent_id", "assignee_sequence", "organization")
    return links.select("patent_id", "assignee_sequence", "company_id").join(n.hint("merge"), ["patent_id", "assignee_sequence"]).select(
        "company_id", "organization"
    )


def company_ids(links: DataFrame) -> DataFrame:
    """Distinct newest company ids of the links, NULL included once."""
    return links.select("company_id").distinct()


def build_companies(links: DataFrame, names: DataFrame, canonical: bool = False) -> DataFrame:
    """One row per company id and distinct printed spelling; 'Unknown Assignee' when it has none.

    With ``canonical`` each id keeps only its most often printed spelling
    (see :func:`canonical_company_names`), so rankings joined to the table no
    longer repeat an owner once per spelling.
    """
    if canonical:
        return canonical_company_names(links, names)
    spellings = (
        company_name_candidates(links, names).where(F.col("company_id").isNotNull()).distinct()
    )
    return company_ids(links).join(spellings, "company_id", "left").select(
        "company_id", F.coalesce("organization", F.lit(UNKNOWN_ASSIGNEE)).alias("name")
    )


def build_companies_unnamed(links: DataFrame) -> DataFrame:
    """Company table without a name source: every distinct id is 'Unknown Assignee'."""
    return company_ids(links).select("company_id", F.lit(UNKNOWN_ASSIGNEE).alias("name"))


def canonical_company_names(links: DataFrame, names: DataFrame) -> DataFrame:
    """One name per company id: its most often printed spelling, smallest text on ties."""
    counts = (
        company_name_candidates(links, names)
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id", "organization")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("company_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("organization").alias("organization"))).alias("best")
    )
    return company_ids(links).join(best, "company_id", "left").select(
        "company_id", F.coalesce(F.col("best.organization"), F.lit(UNKNOWN_ASSIGNEE)).alias("name")
    )


def inventor_links(inventors: DataFrame) -> DataFrame:
    """``(patent_id, rel_id)`` per inventor row, of unknown patents too; missing ids become 'UNKNOWN'."""
    return inventors.select("patent_id", F.coalesce("inventor_id", F.lit(UNKNOWN_ID)).alias("rel_id"))


def company_links(links: DataFrame) -> DataFrame:
    """``(patent_id, company_id)`` per assignee link, of unknown patents too; missing ids become 'UNKNOWN'."""
    return links.select("patent_id", F.coalesce("company_id", F.lit(UNKNOWN_ID)).alias("company_id"))


def build_patent_inventor(inventors: DataFrame, patents: DataFrame) -> DataFrame:
    """``(patent_id, rel_id)`` per inventor row of a known patent; missing ids become 'UNKNOWN'."""
    return inventor_links(inventors).join(patents.select("patent_id").hint("merge"), "patent_id", "left_semi")


def build_patent_assignee(links: DataFrame, patents: DataFrame) -> DataFrame:
    """``(patent_id, company_id)`` per assignee link of a known patent; missing ids become 'UNKNOWN'."""
    return company_links(links).join(patents.select("patent_id").hint("merge"), "patent_id", "left_semi")


# ---------------------------------------------------------------------------
# Older flat layout


def build_inventors_flat(flat: DataFrame) -> DataFrame:
    """One row per flat inventor row: id, display name (any white space trimmed), inline country."""
    country = F.col("country") if "country" in flat.columns else F.lit(None).cast("string")
    return flat.select(
        null_if_missing("inventor_id").alias("inventor_id"),
        join_name_parts(null_if_missing("name_first"), null_if_missing("name_last"), strip_all_whitespace=True).alias("name"),
        F.coalesce(null_if_missing(country), F.lit(UNKNOWN)).alias("country"),
    )


def build_companies_flat(flat: DataFrame) -> DataFrame:
    """``(company_id, name)`` from a flat id/organization file; missing ids dropped, repeats kept."""
    cid = null_if_missing("assignee_id")
    return flat.select(
        cid.alias("company_id"), F.coalesce(null_if_missing("organization"), F.lit(UNKNOWN_ASSIGNEE)).alias("name")
    ).where(F.col("company_id").isNotNull())


def build_relationships_outer(patent_inventor: DataFrame, patent_assignee: DataFrame, patents: DataFrame) -> DataFrame:
    """Relationship table from two link files joined fully on patent id.

    Each file is reduced to distinct pairs first; a side without a pair for the
    patent is NULL, then NULL ids become 'UNKNOWN'; unknown patents drop out.
    """
    pi = patent_inventor.select("patent_id", null_if_missing("inventor_id").alias("inventor_id")).distinct()
    pa = patent_assignee.select("patent_id", null_if_missing("assignee_id").alias("company_id")).distinct()
    joined = pi.join(pa, "patent_id", "full_outer")
    return joined.select(
        "patent_id",
        F.coalesce("inventor_id", F.lit(UNKNOWN_ID)).alias("inventor_id"),
        F.coalesce("company_id", F.lit(UNKNOWN_ID)).alias("company_id"),
    ).join(patents.select("patent_id").hint("merge"), "patent_id", "left_semi")


def build_relationships_exploded(applications: DataFrame, patents: DataFrame) -> DataFrame:
    """Relationship table from the application file's id lists, distinct, known patents only."""
    for needed in ("inventor_id", "assignee_id"):
        if needed not in applications.columns:
            raise MissingColumnError(f"application file has no '{needed}' column")
    exploded = explode_id_lists(applications, "patent_id", {"inventor_id": "inventor_id", "company_id": "assignee_id"})
    return exploded.distinct().join(patents.select("patent_id").hint("merge"), "patent_id", "left_semi")
