"""Cleans a document table and packs it into training sequences.

Stages run in order; each reads what the one before it kept:

1. toxic documents are removed;
2. lines found in three documents or more stay only in the last of them;
3. one document of each group of near-duplicates stays;
4. documents with a benchmark passage are removed;
5. the rest is tokenized and packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontaminate import remove_contaminated
from claimflow.llm.line_dedup import dedup_lines
from claimflow.llm.near_dedup import near_duplicates
from claimflow.llm.packing import pack_documents
from claimflow.llm.storage import Stage
from claimflow.llm.toxicity import remove_toxic
from claimflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return remove_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that it repeats; ``n_chars`` follows the text."""
    out = dedup_lines(docs)
    chars = F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every near-duplicate group."""
    extra = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(extra.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each result is stored and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    stage = Stage(docs, "corpus-pipeline")
    for _, step in STAGES:
        docs = stage.keep(step(spark, docs, sf_dir))
    return docs
