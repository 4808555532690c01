"""Streaming reads of raw tables arriving as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_arriving(spark: SparkSession, folder: str, columns: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of Parquet files arriving in ``folder`` (all columns text)."""
    reader = spark.readStream.schema(text_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
