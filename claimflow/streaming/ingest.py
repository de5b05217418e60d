"""Claim ingestion: raw claim stream -> insert-only table, exactly once.

The stream reads claim event files under the declared schema (nothing
inferred), optionally cleans the types, and appends to a Parquet table
through the file sink. The sink's commit log and the query checkpoint make
every micro-batch visible exactly once, across stops and restarts; readers
of the table's root folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimflow.plans.claims import normalize_claims
from claimflow.schemas import AUTO_FNOL, CLAIMS
from claimflow.sources.sinks import append_stream


def raw_claim_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw claim events read continuously from ``path`` under the claim schema."""
    reader = spark.readStream.schema(AUTO_FNOL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    clean: bool = True,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the claim events arriving under ``source`` to the table at ``table``.

    With ``clean=True`` the cleaned claims table is written (parsed loss
    date, floored submission time); otherwise the raw events as they are.
    """
    stream = raw_claim_stream(spark, source, max_files_per_trigger)
    if clean:
        stream = normalize_claims(stream)
    return append_stream(stream, table, checkpoint, available_now=available_now)


def read_claims_table(spark: SparkSession, table: str, clean: bool = True) -> DataFrame:
    """The committed rows of a claims table written by :func:`start_ingest`."""
    return spark.read.schema(CLAIMS if clean else AUTO_FNOL).parquet(table)
