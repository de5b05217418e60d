"""Policy-expiry updates, on customers, claims and requests made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow.plans import followup
from claimflow.schemas import CUSTOMER_VERSIONS, EXPIRY_UPDATES


@pytest.fixture(scope="module")
def versions(spark):
    rows = spark.sql(
        """SELECT * FROM VALUES
        (1, 'Ann', 'NH', date'2024-12-31', timestamp'2024-05-01 00:00:00Z', 1L, false),
        (1, 'Ann', 'NH', date'2024-11-30', timestamp'2024-05-03 00:00:00Z', 2L, false),
        (1, 'Ann', 'NH', date'2024-11-30', timestamp'2024-05-09 00:00:00Z', 3L, true),
        (2, 'Bo', 'NH', date'2024-12-31', timestamp'2024-05-01 00:00:00Z', 4L, false)
        AS t(account_id, first_name, state_of_residence, policy_expiration_date, updated_at, seq, is_deleted)"""
    )
    missing = {f.name: F.lit(None).cast(f.dataType) for f in CUSTOMER_VERSIONS if f.name not in rows.columns}
    return rows.withColumns(missing).select(*CUSTOMER_VERSIONS.fieldNames())


@pytest.fixture(scope="module")
def requests(spark):
    rows = spark.sql(
        """SELECT * FROM VALUES
        (1L, timestamp'2024-05-02 00:00:00.0004Z', 'Ann', '2024-4-1'),
        (2L, timestamp'2024-05-02 00:00:00.0001Z', 'Ann', '2024-4-2'),
        (3L, timestamp'2024-05-03 00:00:00.0001Z', 'Ann', '2024-4-3'),
        (4L, timestamp'2024-05-04 00:00:00Z', 'Ann', 'soon'),
        (5L, timestamp'2024-05-10 00:00:00Z', 'Ann', '2024-4-5')
        AS t(update_id, requested_at, first_name, new_expiry)"""
    )
    return rows.select(*EXPIRY_UPDATES.fieldNames())


def test_claims_take_the_latest_update_of_the_version_in_force(spark, versions, requests):
    claims = spark.sql(
        """SELECT claim_id, account_id, 'OTHER' AS loss_type, date'2024-04-20' AS date_of_loss, submitted_at, 'NH' AS state_of_loss,
        10 AS amount_of_loss, true AS police_report_uploaded, false AS pictures_needed, false AS pictures_uploaded, submitted_at AS record_ts
        FROM VALUES
        ('before', 1, timestamp'2024-05-01 12:00:00Z'), ('both in one ms', 1, timestamp'2024-05-02 00:00:01Z'),
        ('on the version', 1, timestamp'2024-05-03 00:00:00Z'), ('unreadable', 1, timestamp'2024-05-05 00:00:00Z'),
        ('deleted', 1, timestamp'2024-05-11 00:00:00Z'), ('other name', 2, timestamp'2024-05-11 00:00:00Z'),
        ('unknown', 3, timestamp'2024-05-11 00:00:00Z') AS t(claim_id, account_id, submitted_at)"""
    )
    found = followup.outcomes_after_updates(claims, versions, requests)
    assert {r.claim_id: (r.update_id, r.outcome_before, r.outcome) for r in found.collect()} == {
        "before": (None, "stp", "stp"),
        "both in one ms": (2, "stp", "rejected"),
        "on the version": (3, "stp", "rejected"),
        "unreadable": (3, "stp", "rejected"),
        "deleted": (None, "unmatched", "unmatched"),
        "other name": (None, "stp", "stp"),
        "unknown": (None, "unmatched", "unmatched"),
    }
    # Pairing requests with customers of their name would grow with the product of both.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
