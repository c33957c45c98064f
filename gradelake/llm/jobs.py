"""Runnable corpus jobs: each takes a session and the folder that holds the
tables ``documents``, ``pages``, ``labels`` and ``benchmark``, works on whole
tables and returns one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm import decontamination, html_text, infilling, language_model, licenses, mixing, ngram_join, quality_rules, secrets, sharding, tokens

#: Token shares of the mix: mostly clean prose, some rough text, nothing toxic.
MIX = {"clean": 0.9, "low_quality": 0.1}
OVER_LIMIT = 512


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def trusted_ids(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents; rows with a null label have none."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "clean")
    return labels.where("toxic is not null").select("doc_id", domain.alias("domain"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are alike to 75 %."""
    return ngram_join.ngram_components(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text."""
    return language_model.classify(_read(spark, folder, "documents"), trusted_ids(_read(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Document rates for which the domains have their target token shares."""
    rated = mixing.mixing_rates(_read(spark, folder, "documents"), label_domains(_read(spark, folder, "labels")), MIX)
    return rated.select("doc_id", "n_tokens", "domains", "rate")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark")).drop("text_hash")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.license_report(_read(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the quality rules."""
    return quality_rules.quality_report(_read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in 16 shards along a Hilbert curve."""
    return sharding.shard_report(_read(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_text(_read(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts; the tokenizer is by default the byte-level one in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.token_counts(_read(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > OVER_LIMIT)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in documents."""
    return secrets.secret_report(_read(spark, folder, "documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents."""
    return infilling.infilling_report(_read(spark, folder, "documents"))
