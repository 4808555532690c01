"""Row-wise cleaning steps on resolved raw frames.

Every function here is a projection or filter, so it fuses into the scan's
whole-stage-codegen stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.dates import grant_year, parse_grant_date
from grantlake.functions.missing import is_missing
from grantlake.functions.names import join_name_parts
from grantlake.operators.sentinels import UNKNOWN_ID


def parse_dates(df: DataFrame, raw_col: str = "patent_date", out_col: str = "filing_date") -> DataFrame:
    """Add ``out_col``: the raw date text parsed to a date, NULL when unreadable."""
    return df.withColumn(out_col, parse_grant_date(raw_col))


def derive_year(df: DataFrame, date_col: str = "filing_date", out_col: str = "year") -> DataFrame:
    """Add ``out_col``: the calendar year of ``date_col`` as int."""
    return df.withColumn(out_col, grant_year(date_col))


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULL by a per-column sentinel; present values (even blank ones) stay."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in df.columns])


def full_name(df: DataFrame, first: str, last: str, out_col: str = "name", strip_all_whitespace: bool = False) -> DataFrame:
    """Add a display name joined from two name parts (see :func:`join_name_parts`)."""
    return df.withColumn(out_col, join_name_parts(first, last, strip_all_whitespace))


def filter_known(df: DataFrame, col: str, sentinel: str | None = UNKNOWN_ID) -> DataFrame:
    """Drop rows whose ``col`` is NULL or equals ``sentinel`` (exact, case-sensitive)."""
    cond: Column = F.col(col).isNotNull()
    if sentinel is not None:
        cond = cond & (F.col(col) != F.lit(sentinel))
    return df.where(cond)


def filter_year_range(df: DataFrame, lo: int | Column, hi: int | Column, col: str = "year") -> DataFrame:
    """Rows with ``lo <= year <= hi``; NULL years never qualify, ``lo > hi`` gives none."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return df.where((F.col(col) >= lo_c) & (F.col(col) <= hi_c))


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project ``cols`` and drop repeated rows (NULLs compare equal)."""
    return df.select(*cols).distinct()


def explode_id_lists(df: DataFrame, key: str, lists: dict[str, str], sep: str = "|") -> DataFrame:
    """One row per combination of the elements of several separated id lists.

    ``lists`` maps an output column to the input column holding the list.  A
    missing list counts as one empty element; empty elements (for example
    after a trailing separator) are kept as ''.  The separator is a plain
    character, never a pattern.
    """
    out = df.select(key, *[F.when(is_missing(src), F.lit("")).otherwise(F.col(src)).alias(dst) for dst, src in lists.items()])
    for dst in lists:
        # split() takes a regex; quote the separator so it is literal, and keep trailing empties (limit -1).
        out = out.withColumn(dst, F.explode(F.split(F.col(dst), _literal_pattern(sep), -1)))
    return out


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
