"""Ready-to-run corpus jobs: each takes a session and the folder of the tables.

They apply an operator of this package to a whole table and reduce its result to
ids, counts and checksums that are easy to compare and to store.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import alignment, divergence, licenses, mixing, packing, page_text, quality, repeats, secrets, set_join, token_counts, token_files, vectors
from grantlake.llm.tables import read_documents, read_embeddings, read_pages
from grantlake.sources.storage import new_work_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality.judge(read_documents(spark, folder)).drop("lang", "source")


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens a unigram tokenizer makes of each document."""
    return token_counts.count_tokens(read_documents(spark, folder), _tokenizer("piece_bpe_32k.model"))


def _checksum(ids) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and check what every document reads back as."""
    index = token_files.write_token_files(read_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), new_work_dir(spark, "token-files"))
    return token_files.map_token_ids(index, _checksum, "ids_crc32")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of each document, exact and misspelt."""
    exact = F.filter("finds", lambda f: f["exact"])
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(finds["label"])), ",")
    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["word"]).alias("first_word"),
        F.array_max(exact["word"]).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max("finds.score"), F.lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, known forms and random strings."""
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return secrets.train_and_find(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which copies of documents enter a mix with evened-out sources."""
    return mixing.mix_sources(read_documents(spark, folder).select("doc_id", "source", "text")).select("doc_id", "source", "epoch", "drawn_at")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into as few 2048-token sequences as possible."""
    return packing.pack_documents(read_documents(spark, folder), _tokenizer("word_bpe_49k.json"), 2048)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by 85 percent or more."""
    return set_join.similar_documents(read_documents(spark, folder), words=4, percent=85)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere too."""
    return repeats.remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicates(read_embeddings(spark, folder).select("vec_id", "embedding"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    return alignment.align_tokens(read_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def main_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return page_text.extract_main_text(read_pages(spark, folder).select("page_id", "url", "html"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which."""
    return divergence.source_divergence(read_documents(spark, folder))
