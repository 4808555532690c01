"""Display names built from first and last name parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_NAME = "Unknown"

# Any Unicode white space, plus the ASCII separators Python's str.strip removes.
_ANY_SPACE_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_name_parts(first: str | Column, last: str | Column, strip_all_whitespace: bool = False) -> Column:
    """``first + ' ' + last`` with NULL parts as '', trimmed; 'Unknown' when empty.

    By default only U+0020 spaces are trimmed (as SQL ``TRIM`` does); with
    ``strip_all_whitespace`` every kind of white space is removed from the ends.
    """
    joined = F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
    trimmed = strip_any_whitespace(joined) if strip_all_whitespace else F.trim(joined)
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(UNKNOWN_NAME))


def strip_any_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _ANY_SPACE_EDGES, "")
