"""Corpus operators applied to the tables of a data folder.

Each function takes a session and a folder with ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet, works on whole tables and returns one
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import credentials, licenses, mixing, token_rollup, warc
from ledgerlens.llm.contamination import find_leaks
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.repeated_spans import cut_repeated_spans
from ledgerlens.llm.shingle_join import similar_documents
from ledgerlens.plans.storage import workspace
from ledgerlens.plans.tables import read_named

TOKENIZER = "byte_bpe_50k"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75% the same."""
    return similar_documents(read_named(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of good quality and of toxic language of every document, learned from the labelled ones."""
    return score_quality(read_named(spark, data_dir, "documents"), read_named(spark, data_dir, "labels"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents state."""
    return licenses.find_licenses(read_named(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere."""
    cut = cut_repeated_spans(read_named(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_leaks(read_named(spark, data_dir, "documents"), read_named(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of the sources by weight takes."""
    return mixing.mix_sources(read_named(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens by source and language after the documents are committed as the first batch of a rollup.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    path, vocabulary = workspace(spark, "tokens"), f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}.tiktoken"
    changes = read_named(spark, data_dir, "documents").withColumn("sign", F.lit(1))
    token_rollup.commit_batch(changes, path, 1, vocabulary, TOKENIZER)
    return token_rollup.read_totals(spark, path)


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = credentials.scan_credentials(read_named(spark, data_dir, "documents"))
    kinds = F.transform("strong", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in credentials.STRONG],
        F.sha2(credentials.span_text(F.col("strong")), 256).alias("base_sha256"),
        credentials.span_text(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one that stays."""
    return exact_duplicates(read_named(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives with repeated payloads stored once, as read back from them."""
    path = workspace(spark, "archives")
    warc.write_archives(read_named(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("payload")
