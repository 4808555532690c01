"""Reading the corpus tables, and tables that cut a long plan in two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.sources.storage import new_work_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Costly steps then run once however often their result is used, a lost
    executor repeats none of them, and Spark knows the table's true size when
    it chooses between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key``: the doc_id, or for each row without one a number of its own.

    These numbers count down from the largest long, so rows with an id come first. Only
    the rows without an id are stored, which keeps their numbers the same in every read.
    """
    keyed = docs.withColumn("row_key", F.col("doc_id").cast("long"))
    unnamed = docs.where(F.col("doc_id").cast("long").isNull())
    if unnamed.isEmpty():
        return keyed
    numbered = unnamed.withColumn("row_key", F.lit((1 << 63) - 1) - F.monotonically_increasing_id())
    return keyed.where("row_key IS NOT NULL").unionAll(settle(numbered, "documents-without-id"))


def join_to_texts(docs: DataFrame, side: DataFrame, on: str, row_bytes, how: str = "inner", most_bytes: int = 64 << 20) -> DataFrame:
    """Join the stored table ``side`` to ``docs``, whose texts are large.

    If ``side`` takes at most ``most_bytes`` it goes to every task and the texts stay
    where they are; otherwise both are shuffled. ``row_bytes`` is an expression for
    the size of a row of ``side``.
    """
    size = side.agg(F.sum(row_bytes)).first()[0] or 0
    return docs.join(F.broadcast(side) if size <= most_bytes else side, on, how)
