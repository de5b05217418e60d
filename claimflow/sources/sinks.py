"""Sinks: keyed records, bucketed tables, append and upsert targets.

Batch writers go through Spark's file commit protocol: a failed attempt
leaves no visible rows. Streaming writers keep a checkpoint and the file
sink's commit log, which readers of the sink's folder honour, so every
micro-batch is committed exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.schemas import CLAIM_FIELDS


def keyed_records(events: DataFrame, key: str = "account_id", time_col: str = "record_ts") -> DataFrame:
    """Key/value records: the key as decimal text, the value the ten fields as JSON.

    Numbers stay JSON numbers, flags JSON booleans and text is unchanged
    (non-ASCII kept), so decoding the value gives back the fields exactly.
    """
    return events.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in CLAIM_FIELDS]), {"ignoreNullFields": "false"}).alias("value"),
        F.col(time_col).alias("record_ts"),
    )


def publish(events: DataFrame, path: str, key: str = "account_id", mode: str = "append") -> None:
    """Write keyed records to a folder, one file set per commit."""
    keyed_records(events, key).write.mode(mode).parquet(path)


def distribute(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Hash rows by ``keys`` into ``buckets`` partitions (a shuffle)."""
    return df.repartition(buckets, *keys)


def write_bucketed(
    df: DataFrame, table: str, path: str, key: str, buckets: int = 1, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as a table bucketed by ``key`` into ``buckets`` buckets.

    All rows of one key land in one bucket file set. The bucketing is in the
    catalog, so later joins and aggregations on ``key`` read it without a
    shuffle.
    """
    (
        df.write.mode(mode)
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to an insert-only Parquet table with exactly-once commits."""
    writer = stream.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def read_committed(spark: SparkSession, path: str, schema=None, streaming: bool = False) -> DataFrame:
    """Read a stream sink's folder from its root, honouring its commit log.

    Files from failed or uncommitted attempts are invisible to such a reader.
    """
    reader = spark.readStream if streaming else spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
