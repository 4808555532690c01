"""Look-up of the reference SQL statements by query name.

The statements live beside the code they describe (``*_sql`` modules); a
statement for query ``name`` is the constant ``NAME_SQL``.
"""

from __future__ import annotations

from grantlake.operators import builders_sql
from grantlake.plans import documents, file_profile, owners, queries_sql, trends

_MODULES = (builders_sql, queries_sql, trends, documents, file_profile, owners)


def reference_sql() -> dict[str, str]:
    """Every reference statement keyed by query name."""
    out: dict[str, str] = {}
    for m in _MODULES:
        for attr, value in vars(m).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
