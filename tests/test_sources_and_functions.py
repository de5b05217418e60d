"""Column helpers, the message gate, table selection, the dimension load and plan shape.

Messages, names and rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.functions import epoch_seconds_to_timestamp, is_false, is_true, parse_ymd, utc_date
from claimflow.plans import claims as C
from claimflow.plans import customers as K
from claimflow.plans import jobs
from claimflow.plans import messages as M
from claimflow.schemas import FNOL_MESSAGES


@pytest.mark.parametrize(
    "text, want",
    [
        ("2024-4-2", dt.date(2024, 4, 2)),
        ("2024-04-02", dt.date(2024, 4, 2)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-02-30", None),
        ("2024-13-01", None),
        ("2024-04-31", None),
        ("05/08/2024", None),
        ("20240508", None),
        ("", None),
        (" 2024-04-02", None),
        ("2024-04-02 ", None),
        ("2024-004-02", None),
        ("2024-04-02T00:00", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_parse_ymd(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_ymd("s")).first()[0] == want


def test_epoch_floor_and_utc_date(spark):
    df = spark.createDataFrame([(70.9, dt.datetime(2024, 7, 19, 23, 30))], "x double, ts timestamp")
    row = df.select(
        F.unix_seconds(epoch_seconds_to_timestamp("x")).alias("s"), utc_date("ts").alias("d")
    ).first()
    assert row["s"] == 70
    assert row["d"] == dt.date(2024, 7, 19)


def test_truth_tests_never_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    rows = df.select(is_true("b").alias("t"), is_false("b").alias("f")).collect()
    assert [(r["t"], r["f"]) for r in rows] == [(True, False), (False, True), (False, False)]


# Made-up topic messages covering every refusal and default rule.
_GOOD = (
    '{"claim_id":"x1","account_id":7,"loss_type":"THEFT","date_of_loss":"2024-5-1",'
    '"submitted_at":1714560000.5,"state_of_loss":"MA","amount_of_loss":999,'
    '"police_report_uploaded":true,"pictures_needed":false,"pictures_uploaded":false}'
)
MESSAGES = [
    (1, _GOOD, 100002, True, False),
    (2, _GOOD.replace(',"pictures_uploaded":false', ""), 100001, True, True),
    (3, _GOOD.replace('"amount_of_loss":999', '"amount_of_loss":"999"'), 100002, False, False),
    (4, _GOOD.replace('"amount_of_loss":999', '"amount_of_loss":999.5'), 100002, False, False),
    (5, _GOOD.replace('"account_id":7', '"account_id":4294967296'), 100002, False, False),
    (6, _GOOD.replace('"state_of_loss":"MA"', '"state_of_loss":null'), 100002, False, False),
    (7, _GOOD.replace('"pictures_needed":false', '"pictures_needed":"false"'), 100002, False, False),
    (8, _GOOD[:-5], 100002, False, False),
    (9, None, 100002, False, False),
    (10, _GOOD, 99999, False, False),
    (11, _GOOD.replace("}", ',"adjuster_note":"Zoë ' + "x" * 5000 + '"}'), 100002, True, False),
    (12, "[1,2]", 100002, False, False),
    (13, "{}", 100001, True, True),
]


def test_message_gate(spark):
    df = spark.createDataFrame(
        [(off, 0, "7", v, sid, dt.datetime(2024, 5, 1)) for off, v, sid, _, _ in MESSAGES], FNOL_MESSAGES
    )
    gated = {r["msg_offset"]: r for r in M.gate(df).collect()}
    for off, _, _, ok, defaulted in MESSAGES:
        assert gated[off]["ok"] is ok, off
        assert gated[off]["defaulted"] is defaulted, off
        if not ok:
            assert gated[off]["claim_id"] is None
    assert gated[2]["pictures_uploaded"] is False
    assert gated[13]["claim_id"] == "---" and gated[13]["state_of_loss"] == "N/A"
    assert gated[1]["submitted_at"] == 1714560000.5 and gated[1]["date_of_loss"] == "2024-5-1"


def test_select_tables_is_anchored_and_case_sensitive(spark):
    feed = spark.createDataFrame(
        [(1, "ORCL.ADMIN1.CUSTOMERS"), (2, "orcl.admin1.customers"), (3, "ORCL.ADMIN1.CUSTOMERS2"),
         (4, "ORCL.ADMIN2.CUSTOMERS"), (5, "XORCL.ADMIN1.CUSTOMERS")],
        "seq long, src_table string",
    )
    out = K.select_tables(feed, "ORCL[.]ADMIN1[.]CUSTOMERS", "${databaseName}.${schemaName}.${tableName}")
    assert [(r["seq"], r["topic"]) for r in out.collect()] == [(1, "ORCL.ADMIN1.CUSTOMERS")]
    renamed = K.select_tables(feed, "ORCL[.]ADMIN[12][.]CUSTOMERS", "cdc-${schemaName}-${tableName}")
    assert sorted(r["topic"] for r in renamed.collect()) == ["cdc-ADMIN1-CUSTOMERS", "cdc-ADMIN2-CUSTOMERS"]


def test_load_dimension_rules(spark):
    rows = [
        (1, 10, "Ann", "2024-1-2"),
        (2, 10, "Bea", "2024-01-03"),  # later line, same key: duplicate
        (3, None, "Cy", "2024-01-01"),  # null key
        (4, 11, "D" * 51, "2024-01-01"),  # too long; does not block line 5
        (5, 11, "Émile", "2024-02-30"),  # bad date
        (6, 11, "Éva", None),  # first line of 11 that passes: accepted, null date passes
        (7, 12, "Zoë" + " " * 47, "2024-1-1"),  # 50 characters, more bytes
    ]
    df = spark.createDataFrame(rows, "load_line long, account_id int, first_name string, policy_expiration_date string")
    got = {r["load_line"]: (r["accepted"], r["reason"]) for r in K.load_dimension(df, max_lengths={"first_name": 50}).collect()}
    assert got == {
        1: (True, None),
        2: (False, "duplicate_key"),
        3: (False, "null_key"),
        4: (False, "too_long"),
        5: (False, "bad_date"),
        6: (True, None),
        7: (True, None),
    }


def _window_sums(spark, source):
    """The window sums as they are computed, before the job stores them."""
    return C.loss_sums(jobs._validated(spark, source), "record_ts")


def test_flagship_plan_shape(spark, sf001):
    plan = _window_sums(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BroadcastExchange" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_claim_scan_is_pruned(spark, sf001):
    df = _window_sums(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "auto_fnol" in line]
    assert scans and all("claim_id" not in s for s in scans)


def test_topic_records_map_to_messages(spark):
    from claimflow.sources.kafka import as_messages

    framed = bytes([0]) + (100002).to_bytes(4, "big") + b'{"claim_id":"k1"}'
    plain = b'{"claim_id":"k2"}'
    # Made-up topic records, one with a schema-registry header and one without.
    raw = spark.createDataFrame(
        [(b"7", framed, 3, 10, dt.datetime(2024, 5, 1)), (None, plain, 0, 11, dt.datetime(2024, 5, 1))],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    rows = {r["msg_offset"]: r for r in as_messages(raw).collect()}
    assert rows[10]["schema_id"] == 100002 and rows[10]["msg_value"] == '{"claim_id":"k1"}'
    assert rows[10]["msg_key"] == "7" and rows[10]["msg_partition"] == 3
    assert rows[11]["schema_id"] is None and rows[11]["msg_value"] == '{"claim_id":"k2"}'


def test_customer_and_enrichment_plans_stay_distributed(spark, sf001):
    for job in (jobs.latest_customers, jobs._enriched, jobs.customer_version_history):
        df = job(spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, job.__name__
        assert "EqualTo(src_table,ORCL.ADMIN1.CUSTOMERS)" in plan, job.__name__
