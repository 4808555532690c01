"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and, but for the last,
returns documents with the same columns. Every result is stored before the next
stage starts, so a stage that fails or loses executors restarts from there.

Defined cases: a NULL or empty text fails the quality rules; of documents with one
id that are alike, all or none stay; each document without an id counts by itself; an empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import mixing, packing, quality, secrets, set_join
from grantlake.llm.tables import read_documents, settle, with_row_keys

SEQUENCE_TOKENS = 2048


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the rules of its language and source reject.

    Each row travels with its counts, so the texts are never shuffled.
    """
    rows = docs.select("doc_id", "lang", "source", "text", F.struct(*docs.columns).alias("row"))
    return quality.judge(rows, carry=("row",)).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its 5-word shingles.

    Rows without an id have a key instead. Only the keys of kept rows come back, and
    meet the texts in a merge join: their table grows with the corpus, so it is never broadcast.
    """
    keyed = with_row_keys(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    alike = set_join.similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    first = settle(alike.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct(), "first-documents")
    return keyed.select("row", "row_key").join(first.hint("merge"), "row_key", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document goes."""
    found = secrets.train_and_find(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    masked = secrets.mask_secrets(F.col("text"), F.col("secrets"))
    return found.select(F.col("row").withField("text", masked).alias("row")).select("row.*").withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, for a more even mix; no document goes."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    return mixing.mix_sources(rows).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into as few sequences as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
