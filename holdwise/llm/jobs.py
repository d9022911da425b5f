"""Runnable corpus jobs: each takes the session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import (
    collocations,
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    repeated_strings,
    repetition_rules,
    secret_ledger,
    toxicity,
    web_archives,
    whitening,
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones."""
    return quality_model.quality_scores(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def repetition_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return repetition_rules.repetition_measures(table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, base_dir, "documents"))


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, packed into training sequences; tokenizers lie in ``TOKENIZER_DIR`` by default."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, base_dir, "documents"), tokenizer)


def secret_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they stand."""
    return secret_ledger.secret_digest(table(spark, base_dir, "documents"))


def personal_data_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    return personal_data.personal_data_digest(table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, from a lexicon and model fitted on the labelled ones."""
    return toxicity.toxicity_scores(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each pair."""
    return decontamination.benchmark_matches(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def repeated_string_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated strings takes from every document, with a hash of what stays."""
    found = repeated_strings.without_repeats(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its archive holds it: in full, or as a revisit of a page with the same content."""
    return web_archives.archived_pages(table(spark, base_dir, "pages"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the principal components of all, each scaled to unit deviation."""
    return whitening.whitened(table(spark, base_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words cling together most."""
    return collocations.collocations(table(spark, base_dir, "documents"))
