"""The stored customers table: a version log that grows, and the current view of it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans.customers import current_customers, distinct_versions, version_rows
from claimflow.schemas import CUSTOMER_VERSIONS
from claimflow.sources.sinks import append_stream, read_committed


def append_changes(changes: DataFrame, root: str) -> None:
    """Add the changes that have arrived on a stream to the version log under ``root``.

    The log's checkpoint remembers what was read, so calling this again, after a
    failure too, adds only changes that came since.
    """
    rows = version_rows(changes).select(*CUSTOMER_VERSIONS.fieldNames())
    append_stream(rows, f"{root}/version_log", f"{root}/_checkpoint").awaitTermination()


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version log: one row per account and version time, deletes included."""
    return distinct_versions(read_committed(spark, f"{root}/version_log", CUSTOMER_VERSIONS))


def write_current(spark: SparkSession, root: str) -> str:
    """Write the latest live version of every account to a new folder; returns its path."""
    path = f"{root}/customers-{uuid.uuid4().hex[:12]}"
    current_customers(read_versions(spark, root)).write.parquet(path)
    return path
