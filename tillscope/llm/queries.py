"""Named jobs over a folder of tables: each applies one operator to its whole table.

Every function takes (spark, tables_dir) and returns one row per document,
page, vector or conversation, with counts and checksums of the operator's
output where the output itself is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import host_quality, merges, mixture, placement, secret_scan, simhash, vector_join, wavelet, wrappers
from tillscope.llm.storage import Scratch

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix token files and read every document's ids back."""
    path = f"{Scratch(spark, 'token-files').folder}/shards"
    wavelet.write_shards(_table(spark, tables_dir, "documents"), path)
    return wavelet.read_documents(spark.read.parquet(path))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the shard each belongs to."""
    return placement.place(_table(spark, tables_dir, "documents"), SHARDS)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by merge replay, decode it again, and digest both."""
    encoded = merges.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return merges.decode(encoded).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities of every document and how often it should be read to meet the target mixture."""
    return mixture.document_rates(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    scratch = Scratch(spark, "near-duplicates")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = scratch.store(simhash.with_fingerprint(docs, "fingerprint").drop("text"))
    groups = simhash.near_duplicate_groups(marked, scratch)
    joined = marked.join(groups, marked["fingerprint"] == groups["print"])
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule inputs and verdict of every document, hosts considered."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = Scratch(spark, "quality-rules").store(host_quality.measure(docs).drop("text"))
    judged = host_quality.judge(measured, "source").withColumn("measured", F.col("measured").dropFields("n_lines"))
    return judged.select("doc_id", "measured.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = wrappers.extract_main_text(_table(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_join.similar_vectors(_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many each fixed pattern finds, and where all of them are."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

    def place(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.array_join(F.transform(by_pattern, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"),
    )
