"""A first look at a bulk release: how full, how varied and how lopsided each column is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.missing import is_missing
from grantlake.operators.builders_sql import nz
from grantlake.sources.raw import RAW_TABLE_NAMES


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each named table of text columns, with exact figures.

    Missing values are counted apart; the other figures describe the rest as given. Equal
    values are combined before they are shuffled, so a value on most rows is no hot key.
    Ties for the most frequent value go to the smallest. A column without values has
    counts of 0 and NULL elsewhere, also in an empty table.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = [df.unpivot([], df.columns, "column_name", "value").withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    column = ["table_name", "column_name"]
    values = reduce(DataFrame.unionByName, cells).withColumn("value", F.when(~is_missing("value"), F.col("value")))
    counts = values.groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("n")).alias("less"), "value")))
    figures = counts.groupBy(*column).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing_count"),
        F.count("value").alias("distinct_count"),
        top.alias("top"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.char_length("value")).alias("max_length"),
    )
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    zero = F.lit(0).cast("long")
    return names.join(figures, column, "left").select(
        *column,
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "missing_count", "distinct_count")],
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.less"), zero).alias("top_count"),
        "min_value", "max_value", "max_length",
    )


_CELLS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, {nz('v')} AS v FROM {t} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))" for t in RAW_TABLE_NAMES
)
PROFILE_BULK_FILES_SQL = f"""WITH cells AS ({_CELLS}),
  tops AS (SELECT table_name, column_name, v, count(*) AS n, row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, v) AS place
           FROM cells WHERE v IS NOT NULL GROUP BY table_name, column_name, v)
  SELECT c.table_name, c.column_name, count(*) AS row_count, count(*) - count(c.v) AS missing_count, count(DISTINCT c.v) AS distinct_count,
    any_value(t.v) AS top_value, coalesce(any_value(t.n), 0) AS top_count, min(c.v) AS min_value, max(c.v) AS max_value, max(length(c.v))::INTEGER AS max_length
  FROM cells c LEFT JOIN tops t ON t.table_name = c.table_name AND t.column_name = c.column_name AND t.place = 1
  GROUP BY c.table_name, c.column_name"""
