"""From raw documents to a training corpus in shards.

Every stage takes (spark, docs, folder), works on all documents that its
predecessor kept, and returns those that stay, with the columns of documents;
the last one returns each document's place in the shards.  ``folder`` holds the
tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm import decontamination, language_model, mixing, ngram_join, sharding
from gradelake.llm.jobs import trusted_ids
from gradelake.llm.storage import Stage


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop text that a model of trusted text finds very unlikely."""
    return language_model.accepted(docs, trusted_ids(spark.read.parquet(f"{folder}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.first_of_groups(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring toxic text to no tokens at all and leave all other text as it is."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    domains = labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("clean").alias("domain"))
    return mixing.mixed(docs, domains, {"clean": 1.0}, whole=True)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in 16 shards along a Hilbert curve."""
    return sharding.shard_report(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written
    as Parquet and read again."""
    stage, docs = Stage(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in STAGES:
        docs = stage.write(apply(spark, docs, folder))
    return docs
