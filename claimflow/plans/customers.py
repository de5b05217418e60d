"""Customer jobs: change feed -> versioned customers table and its views.

The change feed holds whole row images of the customer source table with an
envelope of ``seq`` (commit order), ``op`` (R snapshot, I, U, D) and
``change_ts`` (commit time). Every change becomes a version stamped with its
commit time truncated to the millisecond; two changes of one account in the
same millisecond keep only the highest ``seq``. A delete is a tombstone:
claims submitted before it still see the older version, later ones see none.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import parse_ymd, processing_time, to_int32, truncate_to_millis, utc_date
from claimflow.operators.sequence import global_row_number
from claimflow.operators.versions import as_of, latest_per_key, utc_instant, with_validity
from claimflow.schemas import CUSTOMER_COLUMNS, CUSTOMER_VERSIONS

# Qualified name of the customer source table in the change feed.
CUSTOMER_SOURCE_TABLE = "ORCL.ADMIN1.CUSTOMERS"

# Column limits of the customer source table, in characters.
CUSTOMER_MAX_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "dob": 10,
    "state_of_residence": 50,
    "email": 50,
    "drivers_license_num": 50,
}

# Source column -> customers column, for the seven text and date attributes.
_SOURCE_ATTRIBUTES = [
    ("FIRST_NAME", "first_name"),
    ("LAST_NAME", "last_name"),
    ("DOB", "dob"),
    ("STATE_OF_RESIDENCE", "state_of_residence"),
    ("EMAIL", "email"),
    ("DRIVERS_LICENSE_NUM", "drivers_license_num"),
]

_VERSION_ORDER = ["updated_at", "seq"]


def normalize_customers(changes: DataFrame, version_time: str = "commit", keep: Sequence[str] = ()) -> DataFrame:
    """Rename the source columns, cast the id and expiry, stamp the version time.

    ``version_time="commit"`` stamps each change with its commit time
    truncated to the millisecond, so replays give the same versions.
    ``"processing"`` stamps the job's clock instead, one instant per query.
    Text columns are kept exactly (no trimming or case change), as are columns
    named in ``keep``.
    """
    stamp = processing_time() if version_time == "processing" else truncate_to_millis("change_ts")
    return changes.select(
        to_int32("ACCOUNT_ID").alias("account_id"),
        *[F.col(src).alias(dst) for src, dst in _SOURCE_ATTRIBUTES],
        utc_date("POLICY_EXPIRATION_DATE").alias("policy_expiration_date"),
        stamp.alias("updated_at"),
        "seq",
        "op",
        "src_table",
        *keep,
    )


def from_source_table(changes: DataFrame, table: str = CUSTOMER_SOURCE_TABLE) -> DataFrame:
    """Change rows of exactly one source table (the name is case-sensitive)."""
    return changes.filter(F.col("src_table") == F.lit(table))


def version_rows(
    changes: DataFrame, table: str = CUSTOMER_SOURCE_TABLE, version_time: str = "commit"
) -> DataFrame:
    """One version row per change of the source table, deletes flagged; no dedup.

    Row-by-row, so it serves batch and streaming inputs alike.
    """
    normalized = normalize_customers(from_source_table(changes, table), version_time)
    return normalized.withColumn("is_deleted", F.col("op") == F.lit("D")).drop("op", "src_table")


def build_versions(
    changes: DataFrame, table: str = CUSTOMER_SOURCE_TABLE, version_time: str = "commit"
) -> DataFrame:
    """The version log: one row per (account_id, updated_at), deletes included.

    Exact repeated deliveries collapse, and among changes of one account in
    the same millisecond the highest ``seq`` wins. Arrival order plays no part.
    """
    return distinct_versions(version_rows(changes, table, version_time))


def distinct_versions(rows: DataFrame) -> DataFrame:
    """Version rows with one left per account and millisecond, that of the highest ``seq``."""
    return latest_per_key(rows, ["account_id", "updated_at"], ["seq"]).select(*CUSTOMER_VERSIONS.fieldNames())


def current_customers(versions: DataFrame) -> DataFrame:
    """Latest version per account; accounts whose latest version is a delete are absent."""
    latest = latest_per_key(versions, ["account_id"], _VERSION_ORDER)
    return latest.filter(~F.col("is_deleted")).select(*CUSTOMER_COLUMNS)


def customers_at(versions: DataFrame, instant) -> DataFrame:
    """The customers table as it stood at ``instant`` (deleted accounts left out)."""
    rows = as_of(versions, ["account_id"], "updated_at", _VERSION_ORDER, instant)
    return rows.filter(~F.col("is_deleted")).select(*CUSTOMER_COLUMNS)


def compact_versions(versions: DataFrame, instant) -> DataFrame:
    """The versions that claims submitted at ``instant`` or later can still need.

    All later versions stay, and of the earlier ones each account's last unless
    it is a delete: an account without any version matches no claim either.
    """
    in_force = as_of(versions, ["account_id"], "updated_at", _VERSION_ORDER, instant).filter(~F.col("is_deleted"))
    return versions.filter(F.col("updated_at") > utc_instant(instant)).unionByName(in_force)


# Columns that tell who a customer is; routing needs none of them.
PERSONAL_COLUMNS = ["first_name", "last_name", "dob", "email", "drivers_license_num"]


def deleted_accounts(versions: DataFrame) -> DataFrame:
    """Accounts whose latest version is a delete (column ``account_id``)."""
    return latest_per_key(versions, ["account_id"], _VERSION_ORDER).filter("is_deleted").select("account_id")


def erase_personal_data(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with the personal columns of those ``accounts`` set to NULL; nothing else changes."""
    marked = rows.join(accounts.withColumn("_erased", F.lit(True)), "account_id", "left")
    cleared = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in PERSONAL_COLUMNS}
    return marked.withColumns(cleared).select(rows.columns)


def version_history(versions: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every non-delete version.

    ``valid_to`` is the next version's time, NULL for the last; a delete ends
    the interval before it and gives no row itself.
    """
    history = with_validity(versions, "account_id", "updated_at", tiebreak="seq")
    return history.filter(~F.col("is_deleted")).select(
        "account_id",
        "valid_from",
        "valid_to",
        "seq",
        "state_of_residence",
        "policy_expiration_date",
    )


def lookup(current: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return current.filter(F.col(column) == F.lit(value))


def version_time_ties(changes: DataFrame, table: str = CUSTOMER_SOURCE_TABLE) -> DataFrame:
    """Versions of one account that share a millisecond, with the winning seq.

    One row per (account_id, updated_at) held by two or more distinct seqs.
    """
    rows = from_source_table(changes, table).select(
        to_int32("ACCOUNT_ID").alias("account_id"),
        truncate_to_millis("change_ts").alias("updated_at"),
        "seq",
    )
    seqs = rows.groupBy("account_id", "updated_at").agg(F.array_sort(F.collect_set("seq")).alias("_seqs"))
    changes_held = F.size("_seqs")
    return seqs.filter(changes_held >= 2).select(
        "account_id",
        "updated_at",
        changes_held.cast("long").alias("changes"),
        F.element_at("_seqs", -1).alias("winning_seq"),
        F.slice("_seqs", F.lit(1), changes_held - 1).alias("losing_seqs"),
    )


def processing_time_versions(changes: DataFrame, table: str = CUSTOMER_SOURCE_TABLE) -> DataFrame:
    """Versions stamped with the job's clock, one row per change (keyed by seq).

    Every version is then newer than every claim already stored, which is why
    replaying with processing-time versions matches no old claim.
    """
    rows = from_source_table(changes, table).dropDuplicates(["seq"])
    normalized = normalize_customers(rows, version_time="processing")
    return normalized.select(
        "seq", "account_id", "updated_at", (F.col("op") == F.lit("D")).alias("is_deleted")
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are redelivered copies."""
    return changes.dropDuplicates(["seq"])


def ordered_change_feed(changes: DataFrame) -> DataFrame:
    """The snapshot and later changes as one feed, ranked by commit sequence."""
    return global_row_number(distinct_changes(changes), "seq", "rank")


def change_feed(snapshot: DataFrame, changes: DataFrame, snapshot_ts, snapshot_seq: int = 0) -> DataFrame:
    """Present a table snapshot and its later row changes as one change feed.

    Snapshot rows become ``op = 'R'`` changes committed together at
    ``snapshot_ts``. Each gets its own ``seq`` at or below ``snapshot_seq``,
    which must lie below every later change's seq so the snapshot sorts
    first; the numbers come from per-partition ids, so no task sees the
    whole snapshot.
    """
    ts = snapshot_ts if isinstance(snapshot_ts, Column) else F.lit(snapshot_ts).cast("timestamp")
    snap = (
        snapshot.withColumn("seq", (F.lit(snapshot_seq) - F.monotonically_increasing_id()).cast("long"))
        .withColumn("op", F.lit("R"))
        .withColumn("change_ts", ts)
    )
    return snap.unionByName(changes, allowMissingColumns=True)


_TEMPLATE_TOKEN = re.compile(r"\$\{(\w+)\}")
_NAME_PARTS = {"databaseName": 1, "schemaName": 2, "tableName": 3}


def select_tables(
    feed: DataFrame,
    pattern: str,
    template: str,
    name_col: str = "src_table",
    out_col: str = "topic",
) -> DataFrame:
    """Keep rows whose qualified table name matches ``pattern`` as a whole.

    The match is case-sensitive and anchored at both ends. ``out_col`` is
    ``template`` with ``${databaseName}``, ``${schemaName}`` and
    ``${tableName}`` filled from the three dot-separated parts of the name.
    """
    parts = F.split(F.col(name_col), r"\.")
    pieces: list[Column] = []
    pos = 0
    for m in _TEMPLATE_TOKEN.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos : m.start()]))
        pieces.append(F.element_at(parts, _NAME_PARTS[m.group(1)]))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    matched = feed.filter(F.col(name_col).rlike(f"^(?:{pattern})\\z"))
    return matched.withColumn(out_col, F.concat(*pieces) if pieces else F.lit(""))


def load_dimension(
    rows: DataFrame,
    key: str = "account_id",
    order_col: str = "load_line",
    max_lengths: dict[str, int] | None = None,
    date_col: str = "policy_expiration_date",
) -> DataFrame:
    """Check a bulk load against primary-key, length and date limits.

    Adds ``policy_expiration_date`` parsed, ``accepted`` and ``reason`` (the
    first failed limit among null_key, duplicate_key, too_long, bad_date).
    The key's first line that passes the other limits wins; a refused line
    never blocks a later line with the same key. Lengths count characters,
    not bytes, and NULLs pass them. The per-key winner is an aggregate joined
    back, so a repeated key is reduced map-side before any shuffle.
    """
    limits = max_lengths or CUSTOMER_MAX_LENGTHS
    too_long = F.lit(False)
    for c, n in limits.items():
        too_long = too_long | F.coalesce(F.char_length(c) > F.lit(n), F.lit(False))
    parsed = parse_ymd(date_col)
    checked = rows.withColumn("_too_long", too_long).withColumn("_parsed", parsed).withColumn(
        "_bad_date", F.col(date_col).isNotNull() & F.col("_parsed").isNull()
    )
    eligible = F.col(key).isNotNull() & ~F.col("_too_long") & ~F.col("_bad_date")
    winners = checked.filter(eligible).groupBy(key).agg(F.min(order_col).alias("_first"))
    # Lines without a key can't win; joined, they would all meet in one task.
    joined = checked.filter(F.col(key).isNotNull()).join(winners, key, "left").unionByName(
        checked.filter(F.col(key).isNull()), allowMissingColumns=True
    )
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col("_first") < F.col(order_col), F.lit("duplicate_key"))
        .when(F.col("_too_long"), F.lit("too_long"))
        .when(F.col("_bad_date"), F.lit("bad_date"))
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn(date_col, F.col("_parsed"))
        .drop("_too_long", "_parsed", "_bad_date", "_first")
    )


def valid_expiry_requests(requests: DataFrame) -> DataFrame:
    """Policy-expiry update requests whose new date can be read, with that date."""
    parsed = requests.select("update_id", "requested_at", "first_name", parse_ymd("new_expiry").alias("new_expiration_date"))
    return parsed.filter(F.col("new_expiration_date").isNotNull())


def matched_expiry_updates(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Each request with every customer version it applies to, and both expiry dates.

    A request applies to the customers current at its ``requested_at`` whose
    first name equals the request's exactly. Requests with a NULL or unparseable
    date, or no match, give nothing; requests do not see one another's effects.
    """
    intervals = with_validity(versions, "account_id", "updated_at", tiebreak="seq").filter(~F.col("is_deleted"))
    current = (F.col("valid_from") <= F.col("requested_at")) & (
        F.col("valid_to").isNull() | (F.col("requested_at") < F.col("valid_to"))
    )
    return valid_expiry_requests(requests).join(intervals, "first_name").filter(current)


def expiry_update_changes(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Whole-row changes setting the policy expiry of the customers that requests match."""
    return matched_expiry_updates(requests, versions).select(
        "update_id",
        "account_id",
        "first_name",
        "last_name",
        "dob",
        "state_of_residence",
        "email",
        "drivers_license_num",
        F.col("new_expiration_date").alias("policy_expiration_date"),
        F.lit("U").alias("op"),
        F.col("requested_at").alias("change_ts"),
    )


def update_where(current: DataFrame, predicate: Column, assignments: dict[str, Column], at) -> DataFrame:
    """Whole-row update changes: set ``assignments`` on rows meeting ``predicate``."""
    ts = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return (
        current.filter(F.coalesce(predicate, F.lit(False)))
        .withColumns(assignments)
        .withColumn("op", F.lit("U"))
        .withColumn("change_ts", ts)
    )
