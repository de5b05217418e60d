"""What happens to a claim after its first outcome.

Resubmissions replace earlier versions of a claim, late customer changes and
policy-expiry updates alter outcomes already given, and one loss may be
claimed under several ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import truncate_to_millis
from claimflow.operators.asof import ALL_KEYS, asof_lookup
from claimflow.operators.windows import THIRTY_SECONDS, tumble
from claimflow.plans import claims as C
from claimflow.plans import customers as K
from claimflow.schemas import AUTO_FNOL, CLAIM_DEFAULTS, CLAIMS


def claim_status(fnol: DataFrame, versions: DataFrame) -> DataFrame:
    """The outcome of every claim's latest submission.

    Exact copies count once. Rows with one claim id are submissions of one
    claim, except those with the default id, which are claims of their own. The
    latest has the greatest submission time, then record time, then the
    greatest other fields in table order.
    """
    order = ["submitted_at", "record_ts"]
    order += [c for c in AUTO_FNOL.fieldNames() if c not in ("claim_id", *order)]
    row = F.struct(*order)
    no_id = F.col("claim_id") == F.lit(CLAIM_DEFAULTS["claim_id"])
    latest = (
        fnol.distinct()
        .groupBy("claim_id", F.when(no_id, row).alias("_own"))
        .agg(F.count(F.lit(1)).alias("submissions"), F.max(row).alias("_latest"))
        .select("claim_id", "submissions", "_latest.*")
    )
    claims = C.normalize_claims(latest, keep=["submissions"])
    return C.with_outcomes(claims, versions, keep=["submissions"]).select(
        "claim_id", "account_id", "submissions", "date_of_loss", "submitted_at", "amount_of_loss", "outcome"
    )


def repeated_losses(status: DataFrame) -> DataFrame:
    """Account and loss date of validated claims that there are several of."""
    return (
        status.filter(F.col("outcome").isin(*C.VALIDATED_OUTCOMES))
        .groupBy("account_id", "date_of_loss")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col("outcome") == "stp").alias("straight_through"),
            F.sum(F.col("amount_of_loss").cast("long")).alias("total_loss"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        .filter(F.col("claims") >= 2)
    )


def outcomes_after_updates(claims: DataFrame, versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Every claim's outcome without and with the policy-expiry updates.

    An update becomes one more version of each customer it matches, ahead of a
    source version of the same millisecond. These versions are not written out,
    since one request matches every customer of its first name: a claim takes its
    source version first, and then the latest update for that version's first
    name, if it came no earlier than the version.
    """
    source = versions.select(
        "account_id", "updated_at", "first_name", "is_deleted", "state_of_residence", "policy_expiration_date"
    )
    found = asof_lookup(claims, source, "account_id", "submitted_at", "updated_at")
    v = F.col("version")
    matched = v.isNotNull() & ~v["is_deleted"]
    plain = found.select(
        *claims.columns,
        matched.alias("matched"),
        F.when(matched, v["first_name"]).alias("first_name"),
        v["updated_at"].alias("version_at"),
        v["state_of_residence"].alias("state_of_residence"),
        v["policy_expiration_date"].alias("expiry_before"),
    )
    updates = K.valid_expiry_requests(requests).withColumn("updated_at", truncate_to_millis("requested_at"))
    rows = asof_lookup(
        plain, updates, "first_name", "submitted_at", "updated_at", tiebreak="update_id", version_col="update", busy=ALL_KEYS
    )
    u = F.col("update")
    applies = u["updated_at"] >= F.col("version_at")
    rows = rows.withColumns(
        {
            "update_id": F.when(applies, u["update_id"]),
            "expiry_after": F.when(applies, u["new_expiration_date"]).otherwise(F.col("expiry_before")),
        }
    )
    for name, expiry in (("outcome_before", "expiry_before"), ("outcome", "expiry_after")):
        rows = rows.withColumn("policy_expiration_date", F.col(expiry)).withColumn(name, C.outcome(F.col("matched")))
    return rows.select(
        "claim_id", "account_id", "submitted_at", "record_ts", "amount_of_loss", "update_id", "outcome_before", "outcome"
    )


def corrected_outcomes(stored: DataFrame, late_changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored outcomes brought up to date with customer changes that came late.

    Returns every stored row, with ``old_version_seq``, ``old_outcome`` and
    ``corrected``, which tells whether either differs.
    """
    accounts = K.version_rows(late_changes).select("account_id").distinct()
    kept = _with_old(stored.join(accounts, "account_id", "left_anti"))
    return kept.withColumn("corrected", F.lit(False)).unionByName(outcomes_again(stored, late_changes, versions))


_OLD = {"old_version_seq": "version_seq", "old_outcome": "outcome"}


def _with_old(stored: DataFrame) -> DataFrame:
    return stored.withColumns({old: F.col(name) for old, name in _OLD.items()})


def outcomes_again(stored: DataFrame, late_changes: DataFrame, versions: DataFrame) -> DataFrame:
    """The stored claims of accounts with late changes, joined again; columns as in :func:`corrected_outcomes`.

    ``versions`` is the log with the late changes in it.
    """
    accounts = K.version_rows(late_changes).select("account_id").distinct()
    claims = _with_old(stored.join(accounts, "account_id", "left_semi")).select(*CLAIMS.fieldNames(), *_OLD)
    again = C.with_outcomes(claims, versions.join(accounts, "account_id", "left_semi"), keep=list(_OLD))
    same = F.col("version_seq").eqNullSafe(F.col("old_version_seq")) & (F.col("outcome") == F.col("old_outcome"))
    return again.withColumn("corrected", ~same)


def window_entries(outcomes: DataFrame, column: str = "outcome", sign: int = 1) -> DataFrame:
    """Validated loss and number of claims per 30-second record-time window, as entries to add up.

    ``column`` holds the outcome; with ``sign`` -1 the claims are taken out.
    """
    validated = tumble(outcomes.filter(F.col(column).isin(*C.VALIDATED_OUTCOMES)), "record_ts", THIRTY_SECONDS)
    return validated.groupBy("window_start", "window_end").agg(
        (sign * F.sum(F.col("amount_of_loss").cast("long"))).alias("loss"), (sign * F.count(F.lit(1))).alias("claims")
    )


def window_totals(entries: DataFrame) -> DataFrame:
    """Window sums from all entries stored so far; windows left without a claim have no row."""
    totals = entries.groupBy("window_start", "window_end").agg(F.sum("loss").alias("loss_sums"), F.sum("claims").alias("claims"))
    return totals.filter(F.col("claims") > 0).drop("claims")


def window_corrections(changed: DataFrame) -> DataFrame:
    """Entries that correct the stored sums for claims whose outcome changed."""
    both = window_entries(changed).unionByName(window_entries(changed, "old_outcome", sign=-1))
    net = both.groupBy("window_start", "window_end").agg(F.sum("loss").alias("loss"), F.sum("claims").alias("claims"))
    return net.filter((F.col("loss") != 0) | (F.col("claims") != 0))


def changed_windows(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored and corrected sum of every window that the corrections change, null where it has no row."""
    windows = corrections.select("window_start", "window_end")
    old = window_totals(entries.join(windows, ["window_start", "window_end"], "left_semi")).withColumnRenamed("loss_sums", "old_loss_sums")
    new = window_totals(entries.join(windows, ["window_start", "window_end"], "left_semi").unionByName(corrections))
    both = old.join(new, ["window_start", "window_end"], "full")
    return both.filter(~F.col("old_loss_sums").eqNullSafe(F.col("loss_sums")))
