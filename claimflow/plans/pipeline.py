"""The whole claim-processing pipeline over bounded inputs.

Each stage writes a table under one output folder, and the next stage reads
the stored table, so a lost executor only repeats the current stage:

* ``claims``            - cleaned claim events
* ``customer_versions`` - the version log (deletes included)
* ``customers``         - current view: latest live version per account
* ``claim_outcomes``    - every claim with its enriched columns and final
  outcome, partitioned by outcome. All routed tables commit together in this
  one write, and each is a partition-pruned view of it
* ``thirty_second_sums`` - validated loss per 30-second record-time window
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimflow.operators.windows import THIRTY_SECONDS
from claimflow.plans.claims import (
    AMOUNT_LIMIT,
    OUTCOMES,
    VALIDATED_OUTCOMES,
    loss_sums,
    normalize_claims,
    with_outcomes,
)
from claimflow.plans.customers import build_versions, current_customers
from claimflow.schemas import CLAIMS, CUSTOMER_VERSIONS, CUSTOMERS, ENRICHED_COLUMNS, WINDOW_SUMS
from claimflow.sources.ddl import PIPELINE_TABLES, point_table

_TYPES = {f.name: f for f in [*CUSTOMERS.fields, *CLAIMS.fields]}

# Schemas that stored tables are read back under, so that empty ones read too.
STORED_SCHEMAS = {
    "claims": CLAIMS,
    "customer_versions": CUSTOMER_VERSIONS,
    "customers": CUSTOMERS,
    "claim_outcomes": StructType(
        [_TYPES[c] for c in [*ENRICHED_COLUMNS, "record_ts"]]
        + [StructField("version_seq", LongType()), StructField("reason", StringType()), StructField("outcome", StringType())]
    ),
    "thirty_second_sums": WINDOW_SUMS,
}

# Named output tables and the outcomes each one holds.
ROUTED_TABLES = {
    "enriched_claims": [o for o in OUTCOMES if o != "unmatched"],
    "rejected_claims": ["rejected"],
    "potentially_fraudulent_claims": ["fraud"],
    "validated_claims": VALIDATED_OUTCOMES,
    "stp_claims": ["stp"],
    "hitl_claims": ["hitl"],
    "unmatched_claims": ["unmatched"],
    "unrouted_claims": ["unrouted"],
    "untriaged_claims": ["untriaged"],
}


def run_batch(
    spark: SparkSession,
    fnol: DataFrame,
    changes: DataFrame,
    out_dir: str,
    limit: int = AMOUNT_LIMIT,
    time_col: str = "record_ts",
    size: str = THIRTY_SECONDS,
) -> dict[str, str]:
    """Run every stage over bounded inputs; returns the folder of each table."""
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in STORED_SCHEMAS}
    normalize_claims(fnol).write.parquet(paths["claims"])
    build_versions(changes).write.parquet(paths["customer_versions"])
    claims, versions = read_output(spark, out, "claims"), read_output(spark, out, "customer_versions")
    current_customers(versions).write.parquet(paths["customers"])

    outcomes = with_outcomes(claims, versions, limit)
    outcomes.write.partitionBy("outcome").parquet(paths["claim_outcomes"])

    stored = read_output(spark, out, "claim_outcomes")
    validated = stored.filter(F.col("outcome").isin(*VALIDATED_OUTCOMES))
    loss_sums(validated, time_col, size).write.parquet(paths["thirty_second_sums"])
    return paths


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of a pipeline run; routed tables read only their partitions."""
    out = out_dir.rstrip("/")
    if name in ROUTED_TABLES:
        rows = read_output(spark, out, "claim_outcomes").filter(F.col("outcome").isin(*ROUTED_TABLES[name]))
        if name in ("unmatched_claims",):
            return rows.select("claim_id", "account_id", "submitted_at", "amount_of_loss", "reason")
        return rows.select(*ENRICHED_COLUMNS, "record_ts", "version_seq")
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(f"{out}/{name}")


def publish_tables(spark: SparkSession, out_dir: str) -> list[str]:
    """Make a stored run readable by name: fills every declared table, returns the names.

    Tables that the run stored as they are declared are used in place; routed
    ones are written from their partitions of the outcome table.
    """
    out = out_dir.rstrip("/")
    for name, schema in PIPELINE_TABLES.items():
        location = f"{out}/{name}"
        if name in ROUTED_TABLES:
            read_output(spark, out, name).select(*schema.fieldNames()).write.parquet(location)
        point_table(spark, name, schema, location)
    return list(PIPELINE_TABLES)
