"""Event-time as-of join: each fact takes the version in force at its time.

For every fact row the join picks, among the versions with the same key, the
one with the greatest ``version_time <= fact_time`` (inclusive, no look-back
limit). Ties in ``version_time`` go to the highest ``tiebreak``. The chosen
version is carried as one struct, so a column that the chosen version set to
NULL stays NULL instead of being filled from an older version.

Plan shape (built for a key that may hold a large share of all facts):

1. Facts and versions are unioned and sorted per key; a running
   ``last(ignorenulls)`` gives each fact its version. Facts are shuffled once
   and never paired with more than one version.
2. A busy key would be one long sort in one task, so its rows are also cut into
   time buckets. The version in force when a bucket starts is found from one row
   per (busy key, bucket) and added to that bucket.

Which keys are busy decides only how work is spread; results are the same for
any choice.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600

# A key with this share of all facts is busy: there are at most 1,000 of them.
BUSY_SHARE = 0.001

# Given as ``busy``, cuts every key into time buckets without counting any.
ALL_KEYS = "all keys"

_FACT, _VERSION, _CARRY = 2, 1, 0


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(int(bucket_seconds) * 1_000_000))


def busy_keys(facts: DataFrame, key: str, share: float = BUSY_SHARE) -> list:
    """The keys holding at least ``share`` of the facts, so at most ``1 / share`` values.

    Runs a count per key right away, which reads only the key column.
    """
    total = facts.agg(F.count(F.lit(1))).scalar()
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.filter(F.col("_n") >= total * F.lit(share)).select(key).collect()]


def asof_lookup(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    tiebreak: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    version_col: str = "version",
    known_col: str = "key_known",
    busy: Collection | str | None = None,
) -> DataFrame:
    """Attach to every fact the version in force at its time.

    Returns all fact rows (repeats kept) with two more columns:
    ``version_col``, a struct of every ``versions`` column except ``key``
    (NULL when no version precedes the fact), and ``known_col``, true when the
    key has a version at any time. Facts or versions with a NULL key or time
    never match. ``busy`` names the keys to cut into time buckets; by default
    they are looked up with :func:`busy_keys`. :data:`ALL_KEYS` suits a key of few
    values, and facts that are costly to compute twice.
    """
    if busy == ALL_KEYS:
        is_busy = F.lit(True)
    else:
        busy = busy_keys(facts, key) if busy is None else list(busy)
        # Facts without a key find no version, wherever they are; they are spread too.
        is_busy = F.col(key).isNull() | (F.col(key).isin(busy) if busy else F.lit(False))

    def placed(time_col: str) -> list[Column]:
        return [
            F.col(key).alias("_k"),
            is_busy.alias("_busy"),
            F.when(is_busy, _bucket(F.col(time_col), bucket_seconds)).alias("_b"),
            F.col(time_col).alias("_t"),
        ]

    f = facts.select(*placed(fact_time), F.lit(_FACT).alias("_side"), F.struct(*facts.columns).alias("_f"))
    v = versions.filter(F.col(key).isNotNull() & F.col(version_time).isNotNull()).select(
        *placed(version_time),
        F.lit(_VERSION).alias("_side"),
        (F.col(tiebreak) if tiebreak else F.lit(0)).alias("_tb"),
        F.struct(*[c for c in versions.columns if c != key]).alias("_v"),
        F.lit(True).alias("_known"),
    )
    rows = v.unionByName(f, allowMissingColumns=True)
    if busy:
        rows = rows.unionByName(_carried(rows.filter(F.col("_busy") & F.col("_k").isNotNull())), allowMissingColumns=True)
        # Tables stored by key would otherwise leave a busy key's buckets in one task.
        rows = rows.repartition("_k", "_b")

    in_bucket = Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), "_side", "_tb")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    matched = F.when(F.col("_t").isNotNull(), F.last("_v", ignorenulls=True).over(so_far))
    known = F.coalesce(F.max("_known").over(whole), F.lit(False))
    return (
        rows.select("_side", "_f", matched.alias(version_col), known.alias(known_col))
        .filter(F.col("_side") == F.lit(_FACT))
        .select("_f.*", version_col, known_col)
    )


def asof_lookup_stored(facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str, busy: Collection | None = None, **kw) -> DataFrame:
    """:func:`asof_lookup` over tables stored in equally many buckets by ``key``.

    Both tables are joined as they lie: only the rows of busy keys, and facts
    without a key, are shuffled, since one bucket of theirs could be too much for
    one task. Takes the same arguments and returns the same rows. Tables that are
    not stored that way also work, and are shuffled.
    """
    busy = busy_keys(facts, key) if busy is None else list(busy)
    if not busy:
        return asof_lookup(facts, versions, key, fact_time, version_time, busy=[], **kw)
    is_busy = F.col(key).isin(busy)
    quiet = asof_lookup(facts.filter(~is_busy), versions.filter(~is_busy), key, fact_time, version_time, busy=[], **kw)
    spread = asof_lookup(facts.filter(is_busy | F.col(key).isNull()), versions.filter(is_busy), key, fact_time, version_time, busy=busy, **kw)
    return quiet.unionByName(spread)


def _carried(rows: DataFrame) -> DataFrame:
    """For each (key, bucket) with facts, the last version of the buckets before it."""
    per_bucket = rows.groupBy("_k", "_b").agg(
        F.max("_side").alias("_last_side"),
        F.max_by("_v", F.when(F.col("_side") == F.lit(_VERSION), F.struct("_t", "_tb"))).alias("_v"),
    )
    key = Window.partitionBy("_k").orderBy("_b")
    before = key.rowsBetween(Window.unboundedPreceding, -1)
    whole = key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_bucket.select(
        "_k",
        "_b",
        F.lit(_CARRY).alias("_side"),
        "_last_side",
        F.last("_v", ignorenulls=True).over(before).alias("_v"),
        F.max(F.col("_v").isNotNull()).over(whole).alias("_known"),
    ).filter(F.col("_last_side") == F.lit(_FACT)).drop("_last_side")
