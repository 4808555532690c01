"""The raw patent tables as DataFrames in resolved, null-normalised form.

Raw bulk data arrives either as tab-separated files (see :mod:`grantlake.sources.tsv`)
or as Parquet copies with the bulk files' own column names.  Either way each
file is resolved to a fixed set of column names and every missing token is
turned into NULL, which is what the table builders expect.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Union

from pyspark.sql import DataFrame, SparkSession

from grantlake.functions.missing import null_if_missing
from grantlake.sources import columns as C

Part = Union[DataFrame, Callable[[], Union[DataFrame, None]], None]

# Names of the raw tables when stored as Parquet datasets.
RAW_TABLE_NAMES = (
    "patent_records",
    "patent_abstracts",
    "inventor_rows",
    "locations",
    "assignee_links",
    "assignee_names",
    "applications",
)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nullify(df: DataFrame) -> DataFrame:
    """Turn every missing token of every column into NULL."""
    return df.select(*[null_if_missing(c).alias(c) for c in df.columns])


def resolve_patents(df: DataFrame) -> DataFrame:
    return nullify(C.resolve_columns(df, C.PATENT_SPECS, "patents"))


def resolve_abstracts(df: DataFrame) -> DataFrame:
    return nullify(C.resolve_columns(df, C.ABSTRACT_SPECS, "abstracts"))


def resolve_inventors(df: DataFrame) -> DataFrame:
    return nullify(C.resolve_columns(df, C.INVENTOR_SPECS, "inventors"))


def resolve_locations(df: DataFrame) -> DataFrame:
    return nullify(C.resolve_columns(df, C.LOCATION_SPECS, "locations"))


def resolve_assignee_links(df: DataFrame) -> DataFrame:
    return nullify(C.resolve_assignee_links(df))


def resolve_assignee_names(df: DataFrame) -> DataFrame:
    return nullify(C.resolve_columns(df, C.ASSIGNEE_NAME_SPECS, "assignee names"))


class RawTables:
    """Resolved raw inputs; ``locations`` and ``assignee_names`` may be absent (None).

    Each member may be given as a DataFrame or as a function returning one;
    functions run on first use, so a job touches only the inputs it reads.
    """

    NAMES = ("patents", "abstracts", "inventors", "assignee_links", "locations", "assignee_names")

    def __init__(
        self,
        patents: Part,
        abstracts: Part,
        inventors: Part,
        assignee_links: Part,
        locations: Part = None,
        assignee_names: Part = None,
    ) -> None:
        self._parts = dict(
            patents=patents,
            abstracts=abstracts,
            inventors=inventors,
            assignee_links=assignee_links,
            locations=locations,
            assignee_names=assignee_names,
        )

    def _get(self, name: str) -> DataFrame | None:
        v = self._parts[name]
        if v is not None and not isinstance(v, DataFrame):
            v = v()
            self._parts[name] = v
        return v

    def resolve_all(self) -> "RawTables":
        """Resolve every input now, so a missing required column fails before any work is done."""
        for name in self.NAMES:
            self._get(name)
        return self

    patents = property(lambda self: self._get("patents"))
    abstracts = property(lambda self: self._get("abstracts"))
    inventors = property(lambda self: self._get("inventors"))
    assignee_links = property(lambda self: self._get("assignee_links"))
    locations = property(lambda self: self._get("locations"))
    assignee_names = property(lambda self: self._get("assignee_names"))

    @classmethod
    def from_frames(
        cls,
        patents: DataFrame,
        abstracts: DataFrame,
        inventors: DataFrame,
        assignee_links: DataFrame,
        locations: DataFrame | None = None,
        assignee_names: DataFrame | None = None,
    ) -> "RawTables":
        """Resolve frames read from raw files (any header variant)."""
        return cls(
            patents=lambda: resolve_patents(patents),
            abstracts=lambda: resolve_abstracts(abstracts),
            inventors=lambda: resolve_inventors(inventors),
            assignee_links=lambda: resolve_assignee_links(assignee_links),
            locations=_optional_locations(locations),
            assignee_names=None if assignee_names is None else (lambda: resolve_assignee_names(assignee_names)),
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Resolve the Parquet copies of the raw tables stored in ``folder`` (read on first use)."""

        def reader(name: str, resolve: Callable[[DataFrame], DataFrame]) -> Callable[[], DataFrame]:
            return lambda: resolve(read_parquet_table(spark, folder, name))

        def locations() -> DataFrame | None:
            return _optional_locations(read_parquet_table(spark, folder, "locations"))()

        return cls(
            patents=reader("patent_records", resolve_patents),
            abstracts=reader("patent_abstracts", resolve_abstracts),
            inventors=reader("inventor_rows", resolve_inventors),
            assignee_links=reader("assignee_links", resolve_assignee_links),
            locations=locations,
            assignee_names=reader("assignee_names", resolve_assignee_names),
        )


def _optional_locations(df: DataFrame | None) -> Callable[[], DataFrame | None] | None:
    """Locations are optional: absent, or present without the needed columns, means none."""
    if df is None:
        return None

    def resolve() -> DataFrame | None:
        return resolve_locations(df) if C.has_columns(df, C.LOCATION_SPECS) else None

    return resolve
