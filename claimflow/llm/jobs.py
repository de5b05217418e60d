"""Jobs over a folder of corpus tables; each takes ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.collocations import mine_collocations
from claimflow.llm.decontaminate import benchmark_hits
from claimflow.llm.filter_audit import audit_filters, document_filters
from claimflow.llm.likelihood import score_likelihood
from claimflow.llm.line_dedup import dedup_lines
from claimflow.llm.near_dedup import NearDedup, near_duplicates
from claimflow.llm.packing import pack_documents
from claimflow.llm.quality import score_quality
from claimflow.llm.sharding import shard_documents
from claimflow.llm.toxicity import score_toxicity
from claimflow.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles at 80 % similarity."""
    return near_duplicates(_table(spark, source_dir, "documents"), NearDedup(shingle=4))


def repeated_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from every document as repeats, with the digest of what stays."""
    out = dedup_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return out.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document inside benchmark windows of ten words, and which items occur."""
    hits = benchmark_hits(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens; vocabulary from ``TOKENIZER_DIR`` by default."""
    return pack_documents(_table(spark, source_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def likelihood_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return score_likelihood(_table(spark, source_dir, "documents"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each language at every step of all their orders."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    # Texts are read and judged before the join, which then moves only the verdicts.
    fails = {f"fails_{name}": condition for name, condition in document_filters(F.col("text")).items()}
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    judged = docs.select("doc_id", "lang", digest, *[condition.alias(name) for name, condition in fails.items()])
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit_filters(
        judged.join(known, "doc_id", "left"),
        {name[-1]: F.col(name) for name in fails},
        F.col("lang"),
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1},
        ("E", F.col("digest")),
    )


def mixed_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards with the same mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard_documents(docs, 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two and three words that belong together most."""
    return mine_collocations(_table(spark, source_dir, "documents"))
