"""Missing-value tokens of the raw bulk files.

The bulk files are read as text, and the historical loader treated a fixed
set of whole-cell strings as "no value".  These are those strings, compared
case-sensitively and without trimming.  Namibia's country code ``NA`` is in
the list, so Namibia reads as missing, as it always did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell strings that mean "missing" (the pandas read_csv default NA set).
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


_TOKEN_LIST = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in MISSING_TOKENS)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or one of :data:`MISSING_TOKENS`."""
    if isinstance(c, str):
        return F.expr(f"{_ident(c)} IS NULL OR {_ident(c)} IN ({_TOKEN_LIST})")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The value, or NULL when it is missing.

    For a column name the test is written as one SQL expression, so building
    it costs a single call into the JVM however many tokens there are.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_ident(c)} IN ({_TOKEN_LIST}) THEN NULL ELSE {_ident(c)} END")
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)
