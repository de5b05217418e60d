"""The stored batch pipeline and the upsert sink.

Checks the laws the outputs must keep: outcomes reconcile with the input,
window sums add up to the validated total, routed tables are the partitions
of one outcome table, and the upsert sink is independent of arrival order
and retries. Rows built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from claimflow.plans.pipeline import ROUTED_TABLES, read_output, run_batch
from claimflow.session import new_run_dir
from claimflow.sources.tables import read_table
from claimflow.streaming.upsert import UpsertSink


def test_batch_pipeline_tables_reconcile(spark, sf001):
    fnol = read_table(spark, sf001, "auto_fnol")
    cdc = read_table(spark, sf001, "customers_cdc")
    out = new_run_dir(spark, "pipeline-test")
    paths = run_batch(spark, fnol, cdc, out)
    assert set(paths) == {"claims", "customer_versions", "customers", "claim_outcomes", "thirty_second_sums"}

    outcomes = spark.read.parquet(paths["claim_outcomes"])
    assert outcomes.count() == fnol.count()
    validated = read_output(spark, out, "validated_claims")
    stp, hitl, untriaged = (read_output(spark, out, n).count() for n in ("stp_claims", "hitl_claims", "untriaged_claims"))
    assert validated.count() == stp + hitl + untriaged
    total = validated.agg(F.sum(F.col("amount_of_loss").cast("long"))).first()[0]
    sums = spark.read.parquet(paths["thirty_second_sums"]).agg(F.sum("loss_sums")).first()[0]
    assert total == sums
    enriched = read_output(spark, out, "enriched_claims").count()
    unmatched = read_output(spark, out, "unmatched_claims").count()
    assert enriched + unmatched == fnol.count()
    assert set(ROUTED_TABLES) >= {"rejected_claims", "potentially_fraudulent_claims", "validated_claims"}


def _versions(spark, rows):
    return spark.createDataFrame(
        [(k, dt.datetime(2024, 1, 1, 0, 0, t), seq, name, deleted) for k, t, seq, name, deleted in rows],
        "account_id int, updated_at timestamp, seq long, first_name string, is_deleted boolean",
    )


def test_upsert_sink_order_and_retries(spark):
    sink = UpsertSink(new_run_dir(spark, "upsert-test"), ["account_id"], ["updated_at", "seq"])
    # Batch 0 holds a newer version of account 1 than batch 1; batch 1 is retried.
    sink(_versions(spark, [(1, 30, 3, "new", False), (2, 10, 1, "b", False), (3, 5, 2, "c", False)]), 0)
    late = _versions(spark, [(1, 20, 2, "old", False), (3, 40, 9, "c", True), (2, 10, 1, "b", False)])
    sink(late, 1)
    sink(late, 1)
    got = {r["account_id"]: r["first_name"] for r in sink.current(spark).collect()}
    assert got == {1: "new", 2: "b"}


def test_keyed_records_decode_exactly(spark, sf001):
    import json

    from claimflow.schemas import CLAIM_FIELDS
    from claimflow.sources.sinks import keyed_records

    fnol = read_table(spark, sf001, "auto_fnol")
    rows = fnol.collect()
    records = keyed_records(fnol).collect()
    assert len(records) == len(rows)
    for row, rec in zip(rows, records):
        assert rec["key"] == str(row["account_id"])
        decoded = json.loads(rec["value"])
        assert set(decoded) == set(CLAIM_FIELDS)
        assert all(decoded[c] == row[c] for c in CLAIM_FIELDS)
        assert all(type(decoded[c]) is type(row[c]) for c in CLAIM_FIELDS if row[c] is not None)


def test_upsert_version_log_counts_retried_batches_once(spark):
    sink = UpsertSink(new_run_dir(spark, "upsert-log-test"), ["account_id"], ["updated_at", "seq"])
    first = _versions(spark, [(1, 30, 3, "a", False), (2, 10, 1, "b", False)])
    second = _versions(spark, [(1, 40, 4, "c", False)])
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    assert sorted(r["seq"] for r in sink.version_log(spark).collect()) == [1, 3, 4]


def _part_folders(sink):
    return {str(p) for p in Path(sink.root.removeprefix("file:")).glob("parts/*/*/_part=*")}


def test_upsert_rewrites_only_the_parts_of_arriving_keys(spark):
    sink = UpsertSink(new_run_dir(spark, "upsert-parts-test"), ["account_id"], ["updated_at", "seq"], parts=16, keep=2)
    names = {i: f"n{i}" for i in range(300)}
    sink(_versions(spark, [(i, 1, i, name, False) for i, name in names.items()]), 0)
    first = _part_folders(sink)
    assert len(first) == 16
    for batch_id in (1, 1, 2, 3):  # batch 1 is retried
        names[7] = f"changed {batch_id}"
        sink(_versions(spark, [(7, 1 + batch_id, 1000 + batch_id, names[7], False)]), batch_id)
        assert {r.account_id: r.first_name for r in sink.current(spark).collect()} == names
    # Fifteen parts lie where the first batch put them; of the changed one, two snapshots' stay.
    left = _part_folders(sink)
    assert len(left & first) == 15 and len(left - first) == 2

    # A later process with more parts moves every row once and deletes nothing that it did not write.
    wider = UpsertSink(sink.root, ["account_id"], ["updated_at", "seq"], parts=40)
    wider(_versions(spark, [(8, 9, 2000, "gone", True)]), 4)
    wider(_versions(spark, []), 5)
    del names[8]
    assert {r.account_id: r.first_name for r in wider.current(spark).collect()} == names
    assert left < _part_folders(wider)


def test_upsert_sink_without_rows(spark):
    sink = UpsertSink(new_run_dir(spark, "upsert-empty-test"), ["account_id"], ["updated_at", "seq"])
    assert sink.current(spark) is None
    sink(_versions(spark, []), 0)
    assert sink.current(spark).count() == 0
    sink(_versions(spark, [(None, 1, 1, "no key", False), (1, 1, 2, "a", False)]), 1)
    assert {r.first_name for r in sink.current(spark).collect()} == {"no key", "a"}


def test_gate_and_load_outputs_partition_their_input(spark, sf001):
    from claimflow.plans import customers as K
    from claimflow.plans import messages as M

    messages = read_table(spark, sf001, "fnol_messages")
    stored = M.write_gated(M.gate(messages), new_run_dir(spark, "gate-test"))
    events = M.conforming_events(stored).count()
    refused = M.refused_messages(stored).count()
    assert events + refused == messages.count() == stored.count()
    assert events == stored.filter("ok").count()

    load = read_table(spark, sf001, "customer_load")
    checked = K.load_dimension(load)
    accepted = checked.filter("accepted")
    assert accepted.count() + checked.filter("NOT accepted").count() == load.count()
    assert accepted.select("account_id").distinct().count() == accepted.count()
