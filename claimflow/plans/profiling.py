"""Data-quality reports over the raw claim events.

They expose what the pipeline has to cope with: skewed accounts before the
keyed join, repeated claim ids and loss types outside the documented list.
All are grouped aggregations that Spark combines map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.plans.claims import LOSS_TYPES


def account_claim_counts(fnol: DataFrame) -> DataFrame:
    """Claims, total loss and share of all rows per account.

    The grand total is a scalar subquery (one row by construction), so no
    join or single-partition window is needed to compute the shares.
    """
    total = fnol.agg(F.count(F.lit(1)).cast("double"))
    return fnol.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("amount_of_loss").cast("long")).alias("total_loss"),
    ).withColumn("share", F.col("claims") / total.scalar())


def off_list_loss_types(fnol: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Claims and total loss per loss type not exactly on the documented list."""
    allowed = allowed or LOSS_TYPES
    return (
        fnol.filter(~F.col("loss_type").isin(*allowed) | F.col("loss_type").isNull())
        .groupBy("loss_type")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum(F.col("amount_of_loss").cast("long")).alias("total_loss"),
        )
    )


def claim_id_collisions(fnol: DataFrame) -> DataFrame:
    """Claim ids seen more than once: exact redeliveries versus conflicting content.

    First the rows are reduced to distinct whole rows with their counts (NULLs
    compare equal), then grouped per claim id; both steps are partial
    aggregations, so even the much-repeated default id is combined map-side.
    """
    cols = fnol.columns
    distinct_rows = fnol.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("claim_id")
        .agg(
            F.sum("_n").alias("occurrences"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .filter(F.col("occurrences") >= 2)
        .select(
            "claim_id",
            "occurrences",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
            "accounts",
        )
    )
