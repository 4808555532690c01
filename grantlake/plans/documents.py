"""One complete record per patent, for look-up and search.

Names are joined to the links once, when the tables are stored by patent id. Building
the records, and any other question by patent, then moves no rows between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.builders_sql import with_clean
from grantlake.operators.joins import join_split_sentinel
from grantlake.plans.tables import CleanTables
from grantlake.sources.by_patent import read_by_patent, write_by_patent

INVENTORS_TYPE = "array<struct<id:string,name:string,country:string>>"
COMPANIES_TYPE = "array<struct<id:string,names:array<string>>>"


def store_by_patent(t: CleanTables, folder: str, buckets: int | None = None) -> None:
    """Store patents and both link tables by patent id, each link with the names of its id."""
    people = t.inventors.select(F.col("inventor_id").alias("rel_id"), "name", "country")
    spellings = t.companies.groupBy("company_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    tables = {
        "patents": t.patents,
        "patent_inventor": join_split_sentinel(t.patent_inventor, people, "rel_id", "left").select("patent_id", "rel_id", "name", "country"),
        "patent_assignee": join_split_sentinel(t.patent_assignee, spellings, "company_id", "left").select("patent_id", "company_id", "names"),
    }
    write_by_patent(tables, folder, buckets)


def patent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A record per stored patent with its distinct inventors and owners, each ordered by id.

    An id without an entry in the inventor or company table keeps its place with NULL names
    or no spellings. A patent without links has empty lists.
    """
    stored = read_by_patent(spark, folder)
    inventor = F.struct(F.col("rel_id").alias("id"), "name", "country")
    company = F.struct(F.col("company_id").alias("id"), F.coalesce("names", F.array().cast("array<string>")).alias("names"))
    inventors = stored["patent_inventor"].groupBy("patent_id").agg(F.sort_array(F.collect_set(inventor)).alias("inventors"))
    companies = stored["patent_assignee"].groupBy("patent_id").agg(F.sort_array(F.collect_set(company)).alias("companies"))
    # Merging equal buckets moves nothing, a broadcast would copy a whole side to every executor.
    records = stored["patents"].join(inventors.hint("merge"), "patent_id", "left").join(companies.hint("merge"), "patent_id", "left")
    return records.select(
        "patent_id", "title", "filing_date", "year", "abstract",
        F.coalesce("inventors", F.array().cast(INVENTORS_TYPE)).alias("inventors"),
        F.coalesce("companies", F.array().cast(COMPANIES_TYPE)).alias("companies"),
    )


PATENT_DOCUMENTS_SQL = with_clean(
    """SELECT p.*,
    coalesce((SELECT list({'id': l.rel_id, 'name': i.name, 'country': i.country} ORDER BY l.rel_id)
      FROM (SELECT DISTINCT * FROM patent_inventor) l LEFT JOIN inventors i ON i.inventor_id = l.rel_id WHERE l.patent_id = p.patent_id), []) AS inventors,
    coalesce((SELECT list({'id': l.company_id, 'names': coalesce(c.names, [])} ORDER BY l.company_id)
      FROM (SELECT DISTINCT * FROM patent_assignee) l
      LEFT JOIN (SELECT company_id, list(name ORDER BY name) AS names FROM companies GROUP BY company_id) c ON c.company_id = l.company_id
      WHERE l.patent_id = p.patent_id), []) AS companies
  FROM patents p"""
)
