"""Operators over a version log: latest row, validity intervals, as-of reads.

A version log holds one row per (key, version time). Every operator here is
either a grouped aggregation, which Spark combines map-side before the
shuffle so that a key with many versions never lands whole in one task, or a
two-level window whose per-key part is bounded by the number of time buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.asof import DEFAULT_BUCKET_SECONDS, _bucket


def latest_per_key(
    versions: DataFrame,
    keys: list[str],
    order: list[str],
) -> DataFrame:
    """For each key, the whole row with the greatest ``order`` tuple.

    ``max_by`` over a struct of the row keeps the row together, so a NULL set
    by the latest version stays NULL. The aggregation is partial (map-side),
    so a hot key is reduced before it is shuffled.
    """
    others = [c for c in versions.columns if c not in keys]
    return versions.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    ).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def utc_instant(instant: Column | dt.datetime | str) -> Column:
    """A point in time as a column; a ``datetime`` without a time zone is in UTC."""
    if isinstance(instant, dt.datetime) and instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp")


def as_of(
    versions: DataFrame,
    keys: list[str],
    time_col: str,
    order: list[str],
    instant: Column | dt.datetime | str,
) -> DataFrame:
    """The table as it stood at ``instant``: latest version per key at or before it.

    A ``datetime`` without a time zone is in UTC, wherever the program runs.
    """
    return latest_per_key(versions.filter(F.col(time_col) <= utc_instant(instant)), keys, order)


def with_validity(
    versions: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Give each version the half-open interval ``[valid_from, valid_to)``.

    ``valid_to`` is the time of the key's next version, NULL for the last one.
    The next version is looked up inside each (key, time bucket) first; the
    last version of a bucket takes the first version of the key's next
    non-empty bucket, found with a per-key window over one row per bucket.
    """
    order = [F.col(time_col)] + ([F.col(tiebreak)] if tiebreak else [])
    b = _bucket(F.col(time_col), bucket_seconds)
    rows = versions.withColumn("_b", b)
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order)
    rows = rows.withColumn("_next", F.lead(time_col).over(in_bucket))

    firsts = rows.groupBy(key, "_b").agg(F.min(time_col).alias("_first"))
    per_key = Window.partitionBy(key).orderBy("_b")
    next_first = firsts.select(
        key, "_b", F.lead("_first").over(per_key).alias("_next_bucket_first")
    )
    joined = rows.join(next_first, on=[key, "_b"], how="left")
    return joined.select(
        *[c for c in versions.columns],
        F.col(time_col).alias(valid_from),
        F.coalesce(F.col("_next"), F.col("_next_bucket_first")).alias(valid_to),
    )
