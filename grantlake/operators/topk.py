"""Generic ranking helpers: exact distinct counts, top-k, ranks without a global window.

Top-k is written as ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so nothing is sorted globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_count(df: DataFrame, group_col: str, value_col: str, out_col: str = "patent_count") -> DataFrame:
    """Exact number of distinct non-NULL ``value_col`` values per ``group_col``.

    Planned as an aggregate on ``(group, value)`` and then a count per group,
    so a hot group is spread over many tasks by its values.
    """
    return df.groupBy(group_col).agg(F.countDistinct(value_col).alias(out_col))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows under a total order."""
    return df.orderBy(*order).limit(k)


def top_k_distinct(df: DataFrame, group_col: str, value_col: str, k: int = 10, out_col: str = "patent_count") -> DataFrame:
    """Exact distinct count per group, then the ``k`` largest, ties by group ascending."""
    counts = distinct_count(df, group_col, value_col, out_col)
    return top_k(counts, k, [F.col(out_col).desc(), F.col(group_col).asc_nulls_first()])


def lookup_small(small: DataFrame, big: DataFrame, key: str) -> DataFrame:
    """Left-join a small top-k frame to a big lookup table on ``key``.

    The big table is first cut to the small frame's keys with a broadcast
    semi-join (the broadcast side holds at most k keys), so the big table is
    scanned once and never shuffled in full for a handful of rows.
    """
    keys = small.select(key).where(F.col(key).isNotNull())
    matched = big.join(F.broadcast(keys), key, "left_semi")
    return small.join(matched, key, "left")


def dense_count_rank(df: DataFrame, count_col: str, out_col: str = "rank") -> DataFrame:
    """``rank = 1 + number of rows with a strictly greater count``, without a global window.

    A global ``rank()`` window would move every row into one partition.  Here
    rows are grouped by count value; the histogram has at most sqrt(2 N)
    entries for N counted items (distinct counts c_1 < c_2 < ... sum to at most
    N), so it is small and is broadcast back after a running sum.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(count_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(out_col))
    return df.join(F.broadcast(ranks), count_col)


def numbered(df: DataFrame, order: list[Column], out_col: str = "rank") -> DataFrame:
    """Positions 1..n in a total order.  Only for bounded inputs such as a top-k result."""
    return df.withColumn(out_col, F.row_number().over(Window.orderBy(*order)))
