"""The bundle of clean tables that every query reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import builders as B
from grantlake.sources.raw import Part, RawTables

CLEAN_TABLE_NAMES = ("patents", "inventors", "companies", "patent_inventor", "patent_assignee")


class CleanTables:
    """The five clean tables: built from raw inputs on first use, or read from storage."""

    def __init__(
        self,
        patents: Part,
        inventors: Part,
        companies: Part,
        patent_inventor: Part,
        patent_assignee: Part,
        patent_ids: Part = None,
        dated_patents: Part = None,
        inventor_links: Part = None,
        company_links: Part = None,
    ) -> None:
        self._parts = dict(
            patents=patents,
            inventors=inventors,
            companies=companies,
            patent_inventor=patent_inventor,
            patent_assignee=patent_assignee,
            patent_ids=patent_ids,
            dated_patents=dated_patents,
            inventor_links=inventor_links,
            company_links=company_links,
        )

    def _get(self, name: str) -> DataFrame | None:
        v = self._parts[name]
        if v is not None and not isinstance(v, DataFrame):
            v = v()
            self._parts[name] = v
        return v

    patents = property(lambda self: self._get("patents"))
    inventors = property(lambda self: self._get("inventors"))
    companies = property(lambda self: self._get("companies"))
    patent_inventor = property(lambda self: self._get("patent_inventor"))
    patent_assignee = property(lambda self: self._get("patent_assignee"))

    @property
    def known_patent_ids(self) -> DataFrame:
        """Raw patent ids, for "is this a known patent" semi-joins without the abstract join."""
        ids = self._get("patent_ids")
        return ids if ids is not None else self.patents.select("patent_id")

    @property
    def dated_patents(self) -> DataFrame:
        """Patents without their abstracts; abstracts have unique ids, so the rows are the same."""
        dated = self._get("dated_patents")
        return dated if dated is not None else self.patents.drop("abstract")

    @property
    def inventor_links(self) -> DataFrame:
        """``patent_inventor`` that may hold unknown patents too, for joins from known ones."""
        links = self._get("inventor_links")
        return links if links is not None else self.patent_inventor

    @property
    def company_links(self) -> DataFrame:
        """``patent_assignee`` that may hold unknown patents too, for joins from known ones."""
        links = self._get("company_links")
        return links if links is not None else self.patent_assignee

    @classmethod
    def build(cls, raw: RawTables) -> "CleanTables":
        """Build every table from resolved raw frames (each on first use; nothing is computed yet)."""

        def inventors() -> DataFrame:
            if raw.locations is not None:
                return B.build_inventors(raw.inventors, raw.locations)
            return B.build_inventors_no_location(raw.inventors)

        def companies() -> DataFrame:
            if raw.assignee_names is not None:
                return B.build_companies(raw.assignee_links, raw.assignee_names)
            return B.build_companies_unnamed(raw.assignee_links)

        return cls(
            patents=lambda: B.build_patents(raw.patents, raw.abstracts),
            inventors=inventors,
            companies=companies,
            patent_inventor=lambda: B.build_patent_inventor(raw.inventors, raw.patents),
            patent_assignee=lambda: B.build_patent_assignee(raw.assignee_links, raw.patents),
            patent_ids=lambda: raw.patents.select("patent_id"),
            dated_patents=lambda: B.dated_patents(raw.patents).drop("patent_date"),
            inventor_links=lambda: B.inventor_links(raw.inventors),
            company_links=lambda: B.company_links(raw.assignee_links),
        )

    @classmethod
    def from_parquet_raw(cls, spark: SparkSession, folder: str) -> "CleanTables":
        """Build from the Parquet copies of the raw tables in ``folder``."""
        return cls.build(RawTables.from_parquet(spark, folder))

    def register_views(self) -> None:
        """Register each table, and the relationship view, as a temporary view."""
        from grantlake.plans.queries import patent_relationships

        for n in CLEAN_TABLE_NAMES:
            getattr(self, n).createOrReplaceTempView(n)
        patent_relationships(self).createOrReplaceTempView("patent_relationships")
