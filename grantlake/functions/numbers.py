"""Rounding and percent formatting used by the share reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero."""
    return F.round(c.cast("double"), digits)


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10**digits, round to the nearest integer with halves to even, scale back.

    This is the order of operations of array-library rounding, done in double.
    """
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def percent_text(c: Column, digits: int = 1) -> Column:
    """Decimal text with exactly ``digits`` digits after the point and a '%'."""
    return F.concat(F.format_string(f"%.{digits}f", c.cast("double")), F.lit("%"))
