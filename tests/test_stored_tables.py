"""Tables that jobs store: read back by name or folder, they hold the jobs' results."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from claimflow.plans import claims as C
from claimflow.plans import customers as K
from claimflow.plans import followup
from claimflow.plans import jobs
from claimflow.plans import messages as M
from claimflow.schemas import CUSTOMERS_CDC, ENRICHED_COLUMNS, FNOL_MESSAGES
from claimflow.session import checkpoint_root, new_run_dir, remove_run_dir
from claimflow.sources.ddl import drop_table, point_table
from claimflow.sources.tables import read_table
from claimflow.streaming import customers as stored


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_declared_tables_hold_the_results_of_the_jobs(spark, sf0001):
    jobs.claim_tables_catalog(spark, sf0001)
    jobs.claim_tables_catalog(spark, sf0001)  # a second run replaces, it doesn't add
    assert _same(spark.table("thirty_second_sums"), jobs.thirty_second_sums(spark, sf0001))
    assert _same(spark.table("enriched_claims"), jobs.claims_enrichment(spark, sf0001).select(*ENRICHED_COLUMNS))
    assert _same(spark.table("customers"), jobs.latest_customers(spark, sf0001))
    assert spark.table("stp_claims").count() == jobs.stp_claims(spark, sf0001).count() > 0


def test_version_log_takes_each_change_once(spark, sf0001):
    changes = read_table(spark, sf0001, "customers_cdc")
    root = new_run_dir(spark, "version-log-test")
    middle = changes.approxQuantile("seq", [0.5], 0.01)[0]
    changes.filter(changes.seq <= middle).write.parquet(f"{root}/feed/a")

    def update():
        feed = spark.readStream.schema(CUSTOMERS_CDC).parquet(f"{root}/feed/*")
        stored.append_changes(feed, f"{root}/out")

    update()
    update()
    changes.filter(changes.seq > middle).write.parquet(f"{root}/feed/b")
    update()
    logged = spark.read.parquet(f"{root}/out/version_log")
    assert logged.count() == K.from_source_table(changes).count()
    assert _same(stored.read_versions(spark, f"{root}/out"), K.build_versions(changes))
    current = spark.read.parquet(stored.write_current(spark, f"{root}/out"))
    assert _same(current, jobs.latest_customers(spark, sf0001))


def test_gate_takes_exactly_one_object(spark):
    """Made-up messages around one conforming claim."""
    good = json.dumps({"claim_id": "c", "account_id": 7})
    values = {
        "good": good,
        "spaces": f" {good}\n",
        "extra_twice": good[:-1] + ', "note": 1, "note": {"a": []}}',
        "trailing": good + " trailing",
        "two": good + good,
        "list": f"[{good}]",
        "comma": f"{good},{good}",
        "bracket": f"{good}] [",
        "empty": "",
        "none": None,
    }
    rows = [(i, 0, name, value, 100001, None) for i, (name, value) in enumerate(values.items())]
    gated = M.gate(spark.createDataFrame(rows, FNOL_MESSAGES))
    assert {r["msg_key"] for r in gated.filter("ok").collect()} == {"good", "spaces", "extra_twice"}
    assert {r["account_id"] for r in gated.filter("ok").collect()} == {7}


def test_corrected_window_sums_equal_a_full_run(spark, sf0001):
    """Entries added for the late changes bring the stored sums to those of the whole feed; a second repair finds nothing."""
    late = "change_ts >= '2024-05-01' AND change_ts < '2024-05-20'"
    changes = read_table(spark, sf0001, "customers_cdc")
    claims = C.normalize_claims(read_table(spark, sf0001, "auto_fnol"))
    versions = K.build_versions(changes)
    outcomes = C.with_outcomes(claims, K.build_versions(changes.where(f"NOT ({late})")))
    entries = followup.window_entries(outcomes)
    changed = followup.outcomes_again(outcomes, changes.where(late), versions).where("corrected")
    assert changed.count() > 0
    fixes = followup.window_corrections(changed)
    both = entries.unionByName(fixes)
    assert _same(followup.window_totals(both), jobs.thirty_second_sums(spark, sf0001))
    assert followup.changed_windows(entries, fixes).count() > 0
    repaired = followup.corrected_outcomes(outcomes, changes.where(late), versions).select(outcomes.columns)
    assert followup.outcomes_again(repaired, changes.where(late), versions).where("corrected").count() == 0
    assert jobs.window_sum_corrections(spark, sf0001, dt.datetime(2000, 1, 1), dt.datetime(2000, 1, 2)).count() == 0


def test_claims_read_from_the_topic_equal_the_events(spark, odd):
    got = jobs.claim_topic_avro(spark, odd)
    events = read_table(spark, odd, "auto_fnol")
    assert _same(got.select(events.columns), events)
    assert got.where("key != CAST(account_id AS string)").count() == 0


def test_repairs_show_in_the_named_tables(spark, sf0001):
    """Readers of the stored tables see the repaired outcomes and the shortened log."""
    changed = jobs.late_change_corrections(spark, sf0001).count()
    outcomes = spark.table("claim_outcomes")
    columns = ["claim_id", "account_id", "submitted_at", "record_ts", "amount_of_loss", "version_seq", "outcome"]
    assert changed > 0
    assert _same(outcomes.select(columns), jobs.claim_outcomes_batch(spark, sf0001))
    kept = jobs.customer_log_compaction(spark, sf0001)
    assert _same(spark.table("customer_versions"), kept)
    again = K.compact_versions(spark.table("customer_versions"), dt.datetime(2024, 5, 1))
    assert _same(again, kept)


def test_a_table_of_other_columns_is_left_alone(spark):
    path = new_run_dir(spark, "foreign")
    spark.range(3).write.option("path", path).saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="someone_elses"):
        point_table(spark, "someone_elses", CUSTOMERS_CDC, path)
    assert spark.table("someone_elses").count() == 3
    drop_table(spark, "someone_elses")


def test_erasure_leaves_no_file_with_the_data(spark, sf0001):
    """The folder that held the data is gone, and only folders of this run can be removed."""
    root = checkpoint_root(spark)
    folders = lambda: {p.getPath().getName() for p in _list(spark, root)}
    before = folders()
    rows = jobs.customer_erasure(spark, sf0001)
    new = folders() - before
    assert len(new) == 1
    kept = f"{root}/{new.pop()}"
    log = spark.read.parquet(f"{kept}/customer_versions")
    gone = K.deleted_accounts(log)
    assert gone.count() > 0
    for table in (log, rows):
        erased = table.join(gone, "account_id", "left_semi")
        assert erased.where("coalesce(first_name, last_name, dob, email, drivers_license_num) IS NOT NULL").count() == 0
    assert _same(K.erase_personal_data(rows, gone), rows)
    with pytest.raises(ValueError, match="not made"):
        remove_run_dir(spark, f"{root}/other")


def _list(spark, path):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)


def test_cast_account_ids_can_be_stored(spark, sf0001):
    cast = jobs.cast_account_ids(spark, sf0001)
    path = new_run_dir(spark, "cast-ids")
    cast.write.parquet(path)
    stored = cast.sparkSession.read.parquet(path)
    assert stored.columns == ["seq", "ACCOUNT_ID", "account_id"]
    assert stored.count() == cast.count() > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
