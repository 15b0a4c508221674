"""From raw documents to token ids: quality rules, deduplication, mixing, encoding.

Each stage takes (spark, docs, tables_dir), works on everything the stage
before it kept, and returns a table; all but the last return the columns of
the documents unchanged. ``run`` writes each stage's result as Parquet in the
cluster's shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import host_quality, merges, mixture, simhash
from tillscope.llm.storage import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    return host_quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents thinned to the target weights of good, poor and toxic text."""
    return mixture.draw_mixture(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document (doc_id, lang, source, n_tokens, ids)."""
    encoded = merges.encode(docs.select("doc_id", "lang", "source", "text"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("source mixture", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline over the documents of ``tables_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables_dir))
    return docs
