"""Merging a new batch of raw rows into existing inventor and company tables.

Both tables are aggregates that can be updated without re-reading old raw
rows, provided the associative state behind them is kept:

* inventors: per id the greatest first name, last name and country.  The
  merge is a union of the stored state with the batch's state and one more
  ``max`` per id.
* companies: the distinct link keys ``(patent_id, assignee_sequence,
  company_id)`` and the distinct name keys ``(patent_id, assignee_sequence,
  organization)``.  A printed name may arrive before or after its link, so
  new spellings are the new links joined to all names plus the old links
  joined to the new names; the company table is then rebuilt only for ids
  touched by the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.builders import build_companies, inventor_parts, render_inventors
from grantlake.operators.sentinels import UNKNOWN_ASSIGNEE
from grantlake.sources.published import latest_version, new_version_id, publish, read_published


def inventor_state(inventors: DataFrame, locations: DataFrame | None) -> DataFrame:
    """Associative state of a batch: per id the greatest name parts and country."""
    return inventor_parts(inventors, locations)


def merge_inventor_state(state: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Combine two states; the result is the state of both batches together."""
    return state.unionByName(batch_state).groupBy("inventor_id").agg(
        F.max("name_first").alias("name_first"), F.max("name_last").alias("name_last"), F.max("country").alias("country")
    )


def inventors_from_state(state: DataFrame) -> DataFrame:
    return render_inventors(state)


@dataclass
class CompanyState:
    """Distinct link keys and printed-name keys seen so far."""

    links: DataFrame
    names: DataFrame

    @classmethod
    def of(cls, links: DataFrame, names: DataFrame) -> "CompanyState":
        return cls(
            links=links.select("patent_id", "assignee_sequence", "company_id").distinct(),
            names=names.where(F.col("organization").isNotNull())
            .select("patent_id", "assignee_sequence", "organization")
            .distinct(),
        )


def merge_companies(companies: DataFrame, state: CompanyState, links: DataFrame, names: DataFrame) -> tuple[DataFrame, CompanyState]:
    """Merge a batch of assignee links and names into ``companies``; returns the new table and state."""
    batch = CompanyState.of(links, names)
    keys = ["patent_id", "assignee_sequence"]
    all_names = state.names.unionByName(batch.names)
    new_spellings = (
        batch.links.join(all_names, keys)
        .select("company_id", "organization")
        .unionByName(state.links.join(batch.names, keys).select("company_id", "organization"))
        .where(F.col("company_id").isNotNull())
        .distinct()
        .withColumnRenamed("organization", "name")
    )
    new_ids = batch.links.select("company_id").distinct()
    # Old rows of ids that gained a real spelling lose their 'Unknown Assignee' row.
    gained = new_spellings.select("company_id").distinct()
    kept_old = companies.join(gained.withColumn("_gained", F.lit(True)), "company_id", "left").where(
        F.col("_gained").isNull() | (F.col("name") != F.lit(UNKNOWN_ASSIGNEE))
    ).select("company_id", "name")
    # Ids first seen in this batch with no spelling anywhere are 'Unknown Assignee'.
    known_ids = companies.select("company_id").unionByName(gained).distinct()
    unnamed_new = new_ids.join(known_ids, ["company_id"], "left_anti").select(
        "company_id", F.lit(UNKNOWN_ASSIGNEE).alias("name")
    )
    # The NULL id never matches a join key; keep exactly one (NULL, 'Unknown Assignee') row.
    null_row = new_ids.where(F.col("company_id").isNull()).select("company_id", F.lit(UNKNOWN_ASSIGNEE).alias("name"))
    merged = kept_old.unionByName(new_spellings).unionByName(unnamed_new).unionByName(null_row).distinct()
    new_state = CompanyState(
        links=state.links.unionByName(batch.links).distinct(), names=all_names.distinct()
    )
    return merged, new_state


def upsert_inventors(spark: SparkSession, store: str, inventors: DataFrame, locations: DataFrame | None) -> DataFrame:
    """Merge a batch of resolved inventor rows into the inventor table kept under ``store``.

    The per-id state and the rendered table are published together as a new
    version; returns the merged inventor table.
    """
    batch = inventor_state(inventors, locations)
    previous = latest_version(spark, store, "inventor_state")
    state = batch if previous is None else merge_inventor_state(spark.read.parquet(previous), batch)
    version = new_version_id()
    publish(state, store, "inventor_state", version)
    stored = read_published(spark, store, "inventor_state")
    publish(inventors_from_state(stored), store, "inventors", version)
    return read_published(spark, store, "inventors")


def upsert_companies(spark: SparkSession, store: str, links: DataFrame, names: DataFrame) -> DataFrame:
    """Merge a batch of resolved assignee links and printed names into the company table under ``store``."""
    version = new_version_id()
    if latest_version(spark, store, "companies") is None:
        state = CompanyState.of(links, names)
        publish(state.links, store, "company_links", version)
        publish(state.names, store, "company_names", version)
        publish(build_companies(links, names), store, "companies", version)
        return read_published(spark, store, "companies")
    state = CompanyState(read_published(spark, store, "company_links"), read_published(spark, store, "company_names"))
    merged, new_state = merge_companies(read_published(spark, store, "companies"), state, links, names)
    publish(new_state.links, store, "company_links", version)
    publish(new_state.names, store, "company_names", version)
    publish(merged, store, "companies", version)
    return read_published(spark, store, "companies")
