"""Raw claim messages: schema gate, redeliveries and lateness.

The claim topic validates each message against the registered claim schema.
Here that check is a Spark job over stored messages: the JSON value is parsed
once into a VARIANT, and every field's presence, explicit NULL and JSON type
are read from it with built-in functions, so the gate runs in the JVM with
no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.sequence import prior_max
from claimflow.schemas import AUTO_FNOL, CLAIM_DEFAULTS, CLAIM_FIELDS

# Writer schema ids registered for the claim topic.
REGISTERED_SCHEMA_IDS = [100001, 100002]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1

# JSON kind each claim field must have, and the Spark type it is read as.
_FIELD_KINDS = {
    "claim_id": ("string", "string"),
    "account_id": ("int32", "int"),
    "loss_type": ("string", "string"),
    "date_of_loss": ("string", "string"),
    "submitted_at": ("number", "double"),
    "state_of_loss": ("string", "string"),
    "amount_of_loss": ("int32", "int"),
    "police_report_uploaded": ("boolean", "boolean"),
    "pictures_needed": ("boolean", "boolean"),
    "pictures_uploaded": ("boolean", "boolean"),
}


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _whole_json(spark: SparkSession, value: Column) -> Column:
    """The text as one JSON value, or NULL.

    The parser stops after the first value and ignores what follows. So the text
    is parsed as the first of two array elements, the second being its own hash:
    that one is only found in its place when the text is exactly one value.
    Where an object repeats a field, the last one counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), digest.cast("string"), F.lit("]")))
    return F.when(
        F.try_variant_get(pair, "$[1]", "bigint") == digest, F.try_variant_get(pair, "$[0]", "variant")
    )


def _kind_ok(field: Column, kind: str) -> Column:
    t = F.schema_of_variant(field)
    if kind == "string":
        return t == F.lit("STRING")
    if kind == "boolean":
        return t == F.lit("BOOLEAN")
    if kind == "number":
        return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    big = F.try_variant_get(field, "$", "bigint")
    return t.isin(*_INTEGER_TYPES) & big.between(_INT32_MIN, _INT32_MAX)


def gate(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Check every message against the claim schema.

    A message conforms when its writer schema is registered, its value is a
    JSON object, and each claim field is absent or of its type: strings for
    the text fields, integers within 32 bits (no fraction, no text) for the
    account and amount, any number for ``submitted_at`` and booleans for the
    flags. An explicit JSON null refuses. Absent fields take the registered
    defaults and extra fields are ignored.

    Adds ``ok``, ``defaulted`` (conforming but missing a field) and the ten
    typed claim fields, which are NULL on refused rows.
    """
    rows = messages.withColumn("_v", _whole_json(messages.sparkSession, F.col(value_col)))
    vcol = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(vcol).startswith("OBJECT"), F.lit(False))
    ok = F.col("schema_id").isin(*REGISTERED_SCHEMA_IDS) & is_object
    missing = F.lit(False)
    typed: list[Column] = []
    for name in CLAIM_FIELDS:
        kind, spark_type = _FIELD_KINDS[name]
        field = _field(vcol, name)
        absent = field.isNull()
        ok = ok & (absent | F.coalesce(_kind_ok(field, kind), F.lit(False)))
        missing = missing | absent
        value = F.coalesce(
            F.try_variant_get(vcol, f"$.{name}", spark_type),
            F.when(absent, F.lit(CLAIM_DEFAULTS[name]).cast(spark_type)),
        )
        typed.append(value.alias(name))
    ok = F.coalesce(ok, F.lit(False))
    checked = rows.withColumn("ok", ok).withColumn("defaulted", ok & missing)
    return checked.select(
        *messages.columns,
        "ok",
        "defaulted",
        *[F.when(F.col("ok"), t).alias(name) for t, name in zip(typed, CLAIM_FIELDS)],
    )


def conforming_events(gated: DataFrame) -> DataFrame:
    """Conforming messages as claim events (the ten fields plus record time)."""
    return gated.filter(F.col("ok")).select(*AUTO_FNOL.fieldNames())


def refused_messages(gated: DataFrame) -> DataFrame:
    """Refused messages with their raw value, for quarantine."""
    return gated.filter(~F.col("ok")).select(
        "msg_offset", "msg_partition", "msg_key", "msg_value", "schema_id", "record_ts"
    )


def write_gated(gated: DataFrame, path: str) -> DataFrame:
    """Write the checked messages as one table split by verdict; returns it read back.

    ``ok=true`` holds the claim events and ``ok=false`` the quarantine, which
    alone keeps the raw values. :func:`conforming_events` and
    :func:`refused_messages` of the returned table read only their own part.
    """
    rows = gated.withColumn("msg_value", F.when(~F.col("ok"), F.col("msg_value")))
    rows.write.partitionBy("ok").parquet(path)
    return gated.sparkSession.read.schema(rows.schema).parquet(path)


def gate_summary(gated: DataFrame) -> DataFrame:
    """Messages, refusals and defaulted messages per writer schema and partition."""
    return gated.groupBy("schema_id", "msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("ok"), 1)).alias("refused"),
        F.count(F.when(F.col("defaulted"), 1)).alias("defaulted"),
    )


def resent(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once with the same key and value.

    Groups on the key (NULL keys together) and the value's SHA-256 digest, so
    long texts are not shuffled; much-repeated messages are reduced map-side.
    """
    return (
        messages.filter(F.col("msg_value").isNotNull())
        .groupBy("msg_key", F.unhex(F.sha2("msg_value", 256)).alias("digest"))
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.count(F.lit(1)).alias("copies"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_offset", "msg_key", "copies", "first_ts", "last_ts")
    )


def late_arrivals(
    messages: DataFrame,
    order_col: str = "msg_offset",
    time_col: str = "record_ts",
    delay_seconds: float = 0.0,
) -> DataFrame:
    """Flag messages behind the event-time watermark when they arrive.

    Messages arrive in ``order_col`` order. The watermark before a message is
    the greatest event time of all earlier messages minus the delay; a
    message is late when its time is strictly before it. The running maximum
    is computed blockwise, so it never funnels the topic through one task.
    """
    with_prior = prior_max(messages, order_col, time_col, "_prior")
    watermark = F.col("_prior") - F.make_dt_interval(secs=F.lit(float(delay_seconds)))
    return with_prior.select(
        order_col,
        time_col,
        watermark.alias("watermark"),
        F.coalesce(F.col(time_col) < watermark, F.lit(False)).alias("late"),
    )
