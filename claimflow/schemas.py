"""Declared schemas of the input and output tables.

Nothing is inferred: every reader passes one of these schemas, so a file with
an unexpected layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The ten fields of a claim event (first notice of loss), in registered order.
CLAIM_FIELDS = [
    "claim_id",
    "account_id",
    "loss_type",
    "date_of_loss",
    "submitted_at",
    "state_of_loss",
    "amount_of_loss",
    "police_report_uploaded",
    "pictures_needed",
    "pictures_uploaded",
]

# Raw claim events: the ten fields plus the time the record was stored.
AUTO_FNOL = _schema(
    ("claim_id", StringType()),
    ("account_id", IntegerType()),
    ("loss_type", StringType()),
    ("date_of_loss", StringType()),
    ("submitted_at", DoubleType()),
    ("state_of_loss", StringType()),
    ("amount_of_loss", IntegerType()),
    ("police_report_uploaded", BooleanType()),
    ("pictures_needed", BooleanType()),
    ("pictures_uploaded", BooleanType()),
    ("record_ts", TimestampType()),
)

# Registered reader defaults for claim fields a writer did not supply.
CLAIM_DEFAULTS = {
    "claim_id": "---",
    "account_id": 0,
    "loss_type": "OTHER",
    "date_of_loss": "",
    "submitted_at": 0.0,
    "state_of_loss": "N/A",
    "amount_of_loss": 0,
    "police_report_uploaded": False,
    "pictures_needed": False,
    "pictures_uploaded": False,
}

# Raw messages of the claim topic, before schema validation.
FNOL_MESSAGES = _schema(
    ("msg_offset", LongType()),
    ("msg_partition", IntegerType()),
    ("msg_key", StringType()),
    ("msg_value", StringType()),
    ("schema_id", IntegerType()),
    ("record_ts", TimestampType()),
)

# Change feed of the customer source table: whole row images plus an envelope.
CUSTOMERS_CDC = _schema(
    ("seq", LongType()),
    ("src_table", StringType()),
    ("op", StringType()),
    ("change_ts", TimestampType()),
    ("ACCOUNT_ID", DoubleType()),
    ("FIRST_NAME", StringType()),
    ("LAST_NAME", StringType()),
    ("DOB", StringType()),
    ("STATE_OF_RESIDENCE", StringType()),
    ("EMAIL", StringType()),
    ("DRIVERS_LICENSE_NUM", StringType()),
    ("POLICY_EXPIRATION_DATE", TimestampType()),
)

# Rows offered to the initial load of the customer source table.
CUSTOMER_LOAD = _schema(
    ("load_line", LongType()),
    ("account_id", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("dob", StringType()),
    ("state_of_residence", StringType()),
    ("email", StringType()),
    ("drivers_license_num", StringType()),
    ("policy_expiration_date", StringType()),
)

# Requests to set the policy expiry of every current customer with a first name.
EXPIRY_UPDATES = _schema(
    ("update_id", LongType()),
    ("requested_at", TimestampType()),
    ("first_name", StringType()),
    ("new_expiry", StringType()),
)

_SOURCE_CUSTOMER = (
    ("ACCOUNT_ID", LongType()),
    ("FIRST_NAME", StringType()),
    ("LAST_NAME", StringType()),
    ("DOB", StringType()),
    ("STATE_OF_RESIDENCE", StringType()),
    ("EMAIL", StringType()),
    ("DRIVERS_LICENSE_NUM", StringType()),
    ("POLICY_EXPIRATION_DATE", TimestampType()),
)

# The customer feed as stored on its topic, with heartbeats (op H).
CUSTOMER_TOPIC = _schema(
    ("topic_offset", LongType()),
    ("record_ts", TimestampType()),
    ("op", StringType()),
    ("seq", LongType()),
    ("change_ts", TimestampType()),
    *_SOURCE_CUSTOMER,
)

# Customer rows read from the source table range by range.
CUSTOMER_SNAPSHOT = _schema(
    ("snapshot_row", LongType()),
    ("first_id", LongType()),
    ("last_id", LongType()),
    ("low_seq", LongType()),
    ("high_seq", LongType()),
    *_SOURCE_CUSTOMER,
)

INPUT_SCHEMAS = {
    "customer_topic": CUSTOMER_TOPIC,
    "customer_snapshot": CUSTOMER_SNAPSHOT,
    "auto_fnol": AUTO_FNOL,
    "fnol_messages": FNOL_MESSAGES,
    "customers_cdc": CUSTOMERS_CDC,
    "customer_load": CUSTOMER_LOAD,
    "expiry_updates": EXPIRY_UPDATES,
}

# The cleaned claims table.
CLAIMS = _schema(
    ("claim_id", StringType()),
    ("account_id", IntegerType()),
    ("loss_type", StringType()),
    ("date_of_loss", DateType()),
    ("submitted_at", TimestampType()),
    ("state_of_loss", StringType()),
    ("amount_of_loss", IntegerType()),
    ("police_report_uploaded", BooleanType()),
    ("pictures_needed", BooleanType()),
    ("pictures_uploaded", BooleanType()),
    ("record_ts", TimestampType()),
)

# The seven customer attributes a claim is enriched with.
CUSTOMER_ATTRIBUTES = [
    "first_name",
    "last_name",
    "dob",
    "state_of_residence",
    "email",
    "drivers_license_num",
    "policy_expiration_date",
]

# The customers table: one row per account (current view) or per version.
CUSTOMERS = _schema(
    ("account_id", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("dob", StringType()),
    ("state_of_residence", StringType()),
    ("email", StringType()),
    ("drivers_license_num", StringType()),
    ("policy_expiration_date", DateType()),
    ("updated_at", TimestampType()),
)
CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()

# The version log adds the winning change's sequence number and a delete flag.
CUSTOMER_VERSIONS = StructType(
    CUSTOMERS.fields
    + [StructField("seq", LongType(), True), StructField("is_deleted", BooleanType(), True)]
)

# The 17 columns of enriched_claims and of every routed table.
ENRICHED_COLUMNS = [
    "claim_id",
    "account_id",
    *CUSTOMER_ATTRIBUTES,
    "loss_type",
    "date_of_loss",
    "submitted_at",
    "state_of_loss",
    "amount_of_loss",
    "police_report_uploaded",
    "pictures_needed",
    "pictures_uploaded",
]

# Tumbling-window totals.
WINDOW_SUMS = _schema(
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("loss_sums", LongType()),
)
