"""Joins of link rows to lookup tables when one known id is on very many links.

Every link whose raw id was missing carries the same sentinel id
('UNKNOWN'), so that one key can hold a large share of all link rows and
would land in a single task of a shuffled join.  Its links are spread over
several salts, and the few lookup rows with that id are repeated once per salt.
Adaptive execution splits any other skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.operators.sentinels import UNKNOWN_ID

SALTS = 64


def join_split_sentinel(links: DataFrame, lookup: DataFrame, key: str, how: str = "inner", sentinel: str = UNKNOWN_ID) -> DataFrame:
    """``links.join(lookup, key, how)`` with the sentinel key spread over tasks (same result)."""
    is_hot = F.col(key) == F.lit(sentinel)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*links.columns), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted = lookup.withColumn("_salt", F.explode(salts))
    return links.withColumn("_salt", salt).join(salted, [key, "_salt"], how).drop("_salt")
