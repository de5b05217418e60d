"""Avro datasets of claim events under the registered schema.

Readers apply Avro schema resolution: a field the writer lacked takes the
reader schema's default. The file format is addressed by its class name,
which resolves wherever Spark's Avro reader classes are on the classpath even
when the short name ``avro`` is not registered.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.schemas import CLAIM_DEFAULTS, CLAIM_FIELDS

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {
    "claim_id": "string",
    "account_id": "int",
    "loss_type": "string",
    "date_of_loss": "string",
    "submitted_at": "double",
    "state_of_loss": "string",
    "amount_of_loss": "int",
    "police_report_uploaded": "boolean",
    "pictures_needed": "boolean",
    "pictures_uploaded": "boolean",
}


def claim_avro_schema(fields: list[str] | None = None, with_defaults: bool = True) -> str:
    """Avro record schema (JSON text) of the claim event, optionally a subset of fields."""
    record = {
        "type": "record",
        "name": "AutoFnol",
        "namespace": "claims",
        "fields": [
            {"name": f, "type": _AVRO_TYPES[f], **({"default": CLAIM_DEFAULTS[f]} if with_defaults else {})}
            for f in (fields or CLAIM_FIELDS)
        ],
    }
    return json.dumps(record)


def write_avro(df: DataFrame, path: str, avsc: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files under the writer schema ``avsc``."""
    df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", avsc).save(path)


def read_avro(spark: SparkSession, path: str, avsc: str) -> DataFrame:
    """Read Avro files under the reader schema ``avsc``; missing fields take its defaults."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avsc).load(path)


def round_trip(spark: SparkSession, events: DataFrame, path: str, writer_fields: list[str]) -> DataFrame:
    """Write claim events with a writer schema of ``writer_fields``, read them back registered."""
    write_avro(events.select(*writer_fields), path, claim_avro_schema(writer_fields, with_defaults=False))
    back = read_avro(spark, path, claim_avro_schema())
    return back.select(*[F.col(c) for c in CLAIM_FIELDS])
