"""Column expressions shared by every layer (all JVM-side built-ins)."""

from grantlake.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from grantlake.functions.dates import parse_grant_date, grant_year, LATEST_DATE, EARLIEST_DATE
from grantlake.functions.names import join_name_parts, strip_any_whitespace
from grantlake.functions.numbers import round_half_even, round_half_up, percent_text

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "parse_grant_date",
    "grant_year",
    "EARLIEST_DATE",
    "LATEST_DATE",
    "join_name_parts",
    "strip_any_whitespace",
    "round_half_even",
    "round_half_up",
    "percent_text",
]
