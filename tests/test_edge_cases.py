"""Hand-written edge cases of enrichment, routing and window sums.

Times are seconds after 2024-05-08 12:00:00 UTC; a claim's record time is two
seconds after its submission. Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.plans import claims as C
from claimflow.plans import customers as K
from claimflow.schemas import AUTO_FNOL, CUSTOMERS_CDC

T0 = dt.datetime(2024, 5, 8, 12, 0, 0, tzinfo=dt.timezone.utc)
EPOCH0 = 1715169600

# seq, account, op, t, state, email, expiry
CHANGES = [
    (1, 1, "R", 0, "MA", "a@example.com", "2024-06-01"),
    (2, 1, "U", 40, "MA", "a@example.com", "2024-04-20"),
    (3, 1, "U", 70.5, "NH", None, "2024-06-01"),
    (4, 2, "R", 0, "NH", "b@example.com", "2024-05-08"),
    (5, 3, "I", 50, "MI", "c@example.com", "2024-06-01"),
    (6, 4, "R", 0, None, "d@example.com", "2024-06-01"),
    (7, 5, "R", 0, "CA", "e@example.com", "2024-06-01"),
    (8, 5, "D", 30, "CA", "e@example.com", "2024-06-01"),
    (9, 6, "I", 10, "NY", "f@example.com", "2024-04-20"),
    (10, 6, "U", 10, "NY", "f@example.com", "2024-06-01"),
]

# claim, account, t, loss date, state, amount, police, needed, uploaded, matched seq, outcome
CLAIMS = [
    ("c01", 1, 5, "2024-05-08", "MA", 999, True, False, False, 1, "stp"),
    ("c01", 1, 5, "2024-05-08", "MA", 999, True, False, False, 1, "stp"),
    ("c02", 1, 6, "2024-05-08", "MA", 1000, True, False, False, 1, "untriaged"),
    ("c03", 1, 7, "2024-05-08", "MA", 1001, True, False, False, 1, "hitl"),
    ("c04", 1, 8, "2024-05-08", "MA", 500, False, False, False, 1, "hitl"),
    ("c05", 1, 29.9, "2024-05-08", "MA", 500, True, True, False, 1, "hitl"),
    ("c06", 1, 30, "2024-05-08", "MA", 500, True, True, True, 1, "untriaged"),
    ("c07", 1, 31, "2024-05-08", "NH", 500, True, False, False, 1, "fraud"),
    ("c08", 1, 40, "2024-05-08", "NH", 500, True, False, False, 2, "rejected"),
    ("c09", 1, 70.9, "2024-05-08", "NH", 500, True, False, False, 2, "rejected"),
    ("c10", 1, 71, "2024-05-08", "NH", 300, True, False, False, 3, "stp"),
    ("c11", 2, 10, "2024-05-08", "NH", 500, True, False, False, 4, "unrouted"),
    ("c12", 3, 49, "2024-05-08", "MI", 500, True, False, False, None, "unmatched"),
    ("c13", 99, 10, "2024-05-08", "MA", 500, True, False, False, None, "unmatched"),
    ("c14", 4, 10, "2024-05-08", "FL", 500, True, False, False, 6, "unrouted"),
    ("c15", 5, 20, "2024-05-08", "CA", 700, True, False, False, 7, "stp"),
    ("c16", 5, 35, "2024-05-08", "CA", 700, True, False, False, None, "unmatched"),
    ("c17", 6, 10, "2024-05-08", "NY", 200, True, False, False, 10, "stp"),
    ("c18", 1, 9, "2024-02-30", "MA", 500, True, False, False, 1, "unrouted"),
    ("c19", 1, 9, "2024-05-08", "N/A", 500, True, False, False, 1, "fraud"),
    ("c20", 4, 11, "2024-07-01", "FL", 500, True, False, False, 6, "rejected"),
]

REASONS = {"c12": "no_version_yet", "c13": "unknown_account", "c16": "deleted"}


def _at(t: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=t)


@pytest.fixture(scope="module")
def inputs(spark):
    changes = spark.createDataFrame(
        [
            (seq, "ORCL.ADMIN1.CUSTOMERS", op, _at(t), float(acct), f"F{acct}", "L", "1970-01-01",
             state, email, "DL", dt.datetime(*map(int, exp.split("-")), tzinfo=dt.timezone.utc))
            for seq, acct, op, t, state, email, exp in CHANGES
        ],
        CUSTOMERS_CDC,
    )
    fnol = spark.createDataFrame(
        [
            (cid, acct, "ACCIDENT", loss, float(EPOCH0 + t), state, amt, police, needed, up, _at(t + 2))
            for cid, acct, t, loss, state, amt, police, needed, up, _, _ in CLAIMS
        ],
        AUTO_FNOL,
    )
    return fnol, changes


def test_every_claim_gets_its_outcome_and_version(inputs):
    fnol, changes = inputs
    out = C.with_outcomes(C.normalize_claims(fnol), K.build_versions(changes))
    got = sorted((r["claim_id"], r["version_seq"], r["outcome"], r["reason"]) for r in out.collect())
    want = sorted((c[0], c[9], c[10], REASONS.get(c[0])) for c in CLAIMS)
    assert got == want


def test_nulls_set_by_a_version_stay_null(inputs):
    fnol, changes = inputs
    enriched = C.enrich(C.normalize_claims(fnol), K.build_versions(changes))
    row = enriched.filter(F.col("claim_id") == "c10").collect()[0]
    assert row["email"] is None and row["state_of_residence"] == "NH"


@pytest.mark.parametrize(
    "time_col, want",
    [("record_ts", {0: 5399, 30: 1000, 60: 300}), ("submitted_at", {0: 5899, 30: 500, 60: 300})],
)
def test_window_sums(inputs, time_col, want):
    fnol, changes = inputs
    validated = C.validated(C.enrich(C.normalize_claims(fnol), K.build_versions(changes)))
    sums = C.loss_sums(validated, time_col).collect()
    got = {int((r["window_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): r["loss_sums"] for r in sums}
    assert got == want
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(seconds=30) for r in sums)


def test_routes_are_disjoint_and_reconcile(inputs):
    fnol, changes = inputs
    enriched = C.enrich(C.normalize_claims(fnol), K.build_versions(changes))
    labels = C.route_labels_of(enriched).collect()
    for r in labels:
        assert r["routes"] is not None
        assert len(set(r["routes"]) & {"rejected", "fraud", "validated"}) <= 1
        assert not {"stp", "hitl"} <= set(r["routes"])
    outcomes = C.with_outcomes(C.normalize_claims(fnol), K.build_versions(changes))
    assert outcomes.count() == fnol.count()


def test_current_and_as_of_views(inputs):
    _, changes = inputs
    versions = K.build_versions(changes)
    current = {r["account_id"]: r["state_of_residence"] for r in K.current_customers(versions).collect()}
    assert current == {1: "NH", 2: "NH", 3: "MI", 4: None, 6: "NY"}
    at_35 = {r["account_id"] for r in K.customers_at(versions, _at(35)).collect()}
    assert at_35 == {1, 2, 4, 6}
    history = K.version_history(versions).filter("account_id = 1").orderBy("valid_from").collect()
    assert [r["seq"] for r in history] == [1, 2, 3]
    assert history[0]["valid_to"] == history[1]["valid_from"] and history[2]["valid_to"] is None
