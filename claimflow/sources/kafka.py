"""Claim topic adapter for Kafka, where Spark's Kafka connector is installed.

Reading maps topic records onto the message layout the schema gate takes
(``msg_offset``, ``msg_partition``, ``msg_key``, ``msg_value``, ``schema_id``,
``record_ts``), so :func:`claimflow.plans.messages.gate` and everything after
it run unchanged on a live topic. Values framed with a schema-registry
header (one magic byte, then a 4-byte big-endian schema id) keep the id;
JSON payloads follow the header. Producers that write Avro behind it need
``from_avro`` of the spark-avro package to be applied first: the gate refuses
such bytes. Writing publishes keyed records (the
account id as text, the ten claim fields as JSON) with a checkpoint.

The Kafka connector is not part of every Spark installation; where it is
missing, ``format("kafka")`` fails when the query starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.sources.sinks import keyed_records

_MAGIC = 0


def claim_topic_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The claim topic as a stream of raw messages in the gate's layout."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )
    return as_messages(raw)


def as_messages(raw: DataFrame) -> DataFrame:
    """Kafka records (key, value, partition, offset, timestamp) in the gate's layout."""
    value = F.col("value")
    framed = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit(f"{_MAGIC:02x}")))
    schema_id = F.when(framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("int"))
    payload = F.when(framed, F.expr("substring(value, 6)")).otherwise(value)
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        payload.cast("string").alias("msg_value"),
        schema_id.alias("schema_id"),
        F.col("timestamp").alias("record_ts"),
    )


def publish_to_topic(
    events: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    key: str = "account_id",
) -> StreamingQuery:
    """Publish a claim event stream as keyed records to ``topic``, exactly once per batch commit."""
    records = keyed_records(events, key).select("key", "value")
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
