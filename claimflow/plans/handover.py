"""Joining a customer snapshot, read range by range, with the changes made meanwhile.

Every row of the snapshot tells the key range it was read with and the last
commit before (``low_seq``) and after (``high_seq``) that read. A change at or
below the low mark is already in the range; any later one replaces what was read.
The result follows from these marks alone, so arrival order, repeats and restarts
change nothing, and a stopped snapshot goes on with the ranges it has not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import utc_date
from claimflow.operators.versions import latest_per_key
from claimflow.plans.customers import from_source_table

_READ = ["first_id", "last_id", "low_seq", "high_seq"]
_ATTRIBUTES = ["FIRST_NAME", "LAST_NAME", "DOB", "STATE_OF_RESIDENCE", "EMAIL", "DRIVERS_LICENSE_NUM", "POLICY_EXPIRATION_DATE"]


def _account() -> Column:
    return F.col("ACCOUNT_ID").cast("long").alias("account_id")


def unread_ranges(ranges: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The key ranges (``first_id``, ``last_id``) that a stopped snapshot has still to read."""
    return ranges.join(snapshot.select("first_id", "last_id").distinct(), ["first_id", "last_id"], "left_anti")


def last_reads(accounts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For every account in a range that was read, the marks of the last read of it.

    Ranges and accounts meet in blocks of ids as wide as the widest range, so
    each range is in two blocks at most.
    """
    ranges = snapshot.select(*_READ).distinct()
    width = ranges.agg(F.max(F.col("last_id") - F.col("first_id") + 1)).scalar()
    block = lambda c: F.floor(F.col(c) / width)
    cut = ranges.select(*_READ, block("first_id").alias("from_block"), block("last_id").alias("to_block"))
    cut = cut.select(*_READ, F.explode(F.sequence("from_block", "to_block")).alias("block"))
    placed = accounts.select("account_id", block("account_id").alias("block"))
    inside = placed.join(cut, "block").where(F.col("account_id").between(F.col("first_id"), F.col("last_id")))
    last = inside.groupBy("account_id").agg(F.max(F.struct("low_seq", "high_seq")).alias("read"))
    return last.select("account_id", "read.low_seq", "read.high_seq")


def _accounts_read(snapshot: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts of both inputs with their last read, and the row that it found (struct ``found``, null: none)."""
    accounts = snapshot.select(_account()).union(changes.select(_account())).distinct()
    reads = last_reads(accounts, snapshot)
    rows = latest_per_key(snapshot.withColumn("account_id", _account()), ["account_id"], ["low_seq", "high_seq", "snapshot_row"])
    rows = rows.select("account_id", F.struct("low_seq", "high_seq").alias("at"), F.struct(*_ATTRIBUTES).alias("row"))
    # An account's newest row counts only if no later read of its range missed it.
    marks = F.struct("low_seq", "high_seq")
    found = reads.join(rows, "account_id", "left").select("account_id", "low_seq", "high_seq", F.when(F.col("at") == marks, F.col("row")).alias("found"))
    return accounts, found


def hand_over(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The customers table from a snapshot and the change feed beside it, one row per live account.

    ``from_snapshot`` tells whether a row is as the snapshot read it; otherwise
    ``seq`` is that of the change it comes from. Accounts in no range take all
    their changes.
    """
    changes = from_source_table(changes)
    accounts, read = _accounts_read(snapshot, changes)
    last = latest_per_key(changes.withColumn("account_id", _account()), ["account_id"], ["seq"])
    last = last.select("account_id", "seq", "op", F.struct(*_ATTRIBUTES).alias("change"))
    both = accounts.join(read, "account_id", "left").join(last, "account_id", "left")
    newer = F.col("seq").isNotNull() & (F.col("low_seq").isNull() | (F.col("seq") > F.col("low_seq")))
    rows = both.withColumn("from_snapshot", ~newer).withColumn("record", F.when(newer, F.when(F.col("op") != "D", F.col("change"))).otherwise(F.col("found")))
    text = [F.col("record")[c].alias(c.lower()) for c in _ATTRIBUTES[:-1]]
    expiry = rows.where(F.col("record").isNotNull()).withColumn("expires", F.col("record")[_ATTRIBUTES[-1]])
    return expiry.select(
        "account_id", *text, utc_date("expires").alias("policy_expiration_date"), "from_snapshot", F.when(~F.col("from_snapshot"), F.col("seq")).alias("seq")
    )


def audit_source(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Accounts whose row in the source table is in no state that the change feed allows.

    A range was read at some point from its low to its high mark, so the state
    before the low mark and every one up to the high mark are allowed. ``fault``
    is ``missing_in_source``, ``missing_in_feed`` or ``differs``.
    """
    changes = from_source_table(changes)
    _, read = _accounts_read(snapshot, changes)
    states = changes.select(_account(), "seq", F.when(F.col("op") != "D", F.struct(*_ATTRIBUTES)).alias("state"))
    seen = read.join(states, "account_id", "left").where("seq IS NULL OR seq <= high_seq")
    # An account whose changes all came after the read has no state up to it.
    early = F.col("seq") <= F.col("low_seq")
    allowed = seen.groupBy("account_id").agg(
        F.max_by(F.struct("state"), F.when(early, F.col("seq")))["state"].alias("before"),
        F.coalesce(F.max(F.when(~early, F.col("state").eqNullSafe(F.col("found")))), F.lit(False)).alias("met"),
        F.coalesce(F.max(F.when(~early, F.col("state").isNotNull())), F.lit(False)).alias("present"),
    )
    judged = read.select("account_id", "found").join(allowed, "account_id", "left")
    met = F.coalesce("met", F.lit(False)) | F.col("before").eqNullSafe(F.col("found"))
    present = F.coalesce("present", F.lit(False)) | F.col("before").isNotNull()
    fault = F.when(F.col("found").isNull(), "missing_in_source").when(~present, "missing_in_feed").otherwise("differs")
    return judged.where(~met).select("account_id", fault.alias("fault"))
