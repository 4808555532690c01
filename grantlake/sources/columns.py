"""Column resolution for raw bulk files whose headers vary between releases.

Raw files name the same field differently from release to release
(``patent_title`` or ``title``, upper or lower case, ...).  A
:class:`ColumnSpec` lists the accepted aliases of one field; resolution picks
the first header, in header order, whose lower-cased name is an alias.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A required field has no matching column in the file's header."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    aliases: tuple[str, ...]
    required: bool = True


def find_column(columns: list[str], aliases: tuple[str, ...]) -> str | None:
    """First header, in header order, matching any alias case-insensitively."""
    wanted = {a.lower() for a in aliases}
    for c in columns:
        if c.lower() in wanted:
            return c
    return None


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_columns(df: DataFrame, specs: tuple[ColumnSpec, ...], source: str = "input") -> DataFrame:
    """Rename matched columns to their spec names and drop all others.

    A missing required field raises :class:`MissingColumnError`; a missing
    optional field becomes a NULL string column.
    """
    cols = []
    for spec in specs:
        found = find_column(df.columns, spec.aliases)
        if found is None:
            if spec.required:
                raise MissingColumnError(f"{source}: no column for '{spec.name}' (accepted: {', '.join(spec.aliases)})")
            cols.append(F.lit(None).cast("string").alias(spec.name))
        else:
            cols.append(_quoted(found).alias(spec.name))
    return df.select(*cols)


def has_columns(df: DataFrame, specs: tuple[ColumnSpec, ...]) -> bool:
    """True when every required spec finds a column."""
    return all(find_column(df.columns, s.aliases) is not None for s in specs if s.required)


# Columns of company ids; each release adds its date.
COMPANY_ID_PREFIX = "disamb_assignee_id_"


def latest_version_column(df: DataFrame, prefix: str = COMPANY_ID_PREFIX) -> str:
    """Name of the newest release column: the greatest name with the (case-sensitive) prefix."""
    matches = [c for c in df.columns if c.startswith(prefix)]
    if not matches:
        raise MissingColumnError(f"no column starting with '{prefix}'")
    return max(matches)


# Accepted header aliases of each raw bulk file, in the order they are listed
# by the file format's documentation.
PATENT_SPECS = (
    ColumnSpec("patent_id", ("patent_id",)),
    ColumnSpec("title", ("patent_title", "title")),
    ColumnSpec("patent_date", ("patent_date", "filing_date")),
)
ABSTRACT_SPECS = (
    ColumnSpec("patent_id", ("patent_id",)),
    ColumnSpec("abstract", ("patent_abstract", "abstract")),
)
INVENTOR_SPECS = (
    ColumnSpec("patent_id", ("patent_id",)),
    ColumnSpec("inventor_id", ("inventor_id", "persistent_inventor_id", "id")),
    ColumnSpec("name_first", ("disambig_inventor_name_first", "name_first", "first_name")),
    ColumnSpec("name_last", ("disambig_inventor_name_last", "name_last", "last_name")),
    ColumnSpec("location_id", ("location_id",), required=False),
)
LOCATION_SPECS = (
    ColumnSpec("location_id", ("location_id",)),
    ColumnSpec("country", ("country", "disambig_country", "nationality")),
)
ASSIGNEE_LINK_SPECS = (
    ColumnSpec("patent_id", ("patent_id",)),
    ColumnSpec("assignee_sequence", ("assignee_sequence",)),
)
ASSIGNEE_NAME_SPECS = (
    ColumnSpec("patent_id", ("patent_id",)),
    ColumnSpec("assignee_sequence", ("assignee_sequence",)),
    ColumnSpec("organization", ("organization", "raw_assignee_organization", "name"), required=False),
)


def resolve_assignee_links(df: DataFrame, prefix: str = COMPANY_ID_PREFIX) -> DataFrame:
    """``(patent_id, assignee_sequence, company_id)`` with the newest release id."""
    newest = latest_version_column(df, prefix)
    keys = resolve_columns(df, ASSIGNEE_LINK_SPECS, "assignee links").columns
    found = [find_column(df.columns, s.aliases) for s in ASSIGNEE_LINK_SPECS]
    return df.select(*[_quoted(f).alias(k) for f, k in zip(found, keys)], _quoted(newest).alias("company_id"))
