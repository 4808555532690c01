"""Grant-date parsing.

Raw dates are text.  A date is accepted when, after removing surrounding white
space, it is an ISO ``YYYY-MM-DD`` date, optionally followed by a space or
``T`` and a time of day, which is ignored.  Impossible calendar dates, other
forms and dates outside the range the historical loader could represent
(1677-09-22 .. 2262-04-11, the span of a nanosecond timestamp) become NULL.
Each value is parsed on its own, so the result never depends on the other
rows of a batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlake.functions.missing import null_if_missing

# First and last whole day representable as a nanosecond timestamp.
EARLIEST_DATE = _dt.date(1677, 9, 22)
LATEST_DATE = _dt.date(2262, 4, 11)

# ISO date with an optional time of day after a space or 'T'.
ISO_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def parse_grant_date(c: str | Column) -> Column:
    """Parse raw grant-date text to a ``date``; NULL when it does not parse."""
    raw = null_if_missing(F.col(c) if isinstance(c, str) else c)
    stripped = F.regexp_replace(raw, _EDGE_SPACE, "")
    day_text = F.regexp_extract(stripped, ISO_DATE_PATTERN, 1)
    parsed = F.try_to_date(F.nullif(day_text, F.lit("")), "yyyy-MM-dd")
    in_range = parsed.between(F.lit(EARLIEST_DATE), F.lit(LATEST_DATE))
    return F.when(in_range, parsed)


def grant_year(c: str | Column) -> Column:
    """Calendar year of a date column as ``int``; NULL stays NULL."""
    return F.year(F.col(c) if isinstance(c, str) else c).cast("int")
