"""Jobs that store routed rows return none, rather than fail, when nothing is routed."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_ymd
from claimflow.operators.versions import as_of
from claimflow.plans import jobs
from claimflow.session import new_run_dir
from claimflow.sources.tables import read_table


def test_selecting_no_table_gives_no_rows(spark, sf0001):
    none = jobs.change_feed_table_select(spark, sf0001, pattern="NO[.]SUCH[.]TABLE")
    assert none.columns == ["seq", "topic", "op", "ACCOUNT_ID"]
    assert none.count() == 0


def test_splits_without_claims_give_no_rows(spark, sf0001):
    folder = new_run_dir(spark, "no-claims")
    read_table(spark, sf0001, "auto_fnol").where("false").write.parquet(f"{folder}/auto_fnol.parquet")
    read_table(spark, sf0001, "customers_cdc").write.parquet(f"{folder}/customers_cdc.parquet")
    assert jobs.claims_validation_split(spark, folder).count() == 0
    assert jobs.claims_triage_split(spark, folder).count() == 0


def test_year_zero_is_not_a_date(spark):
    row = spark.range(1).select(parse_ymd(F.lit("0000-01-01")).alias("zero"), parse_ymd(F.lit("0001-01-01")).alias("one")).first()
    assert row.zero is None and row.one == dt.date(1, 1, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_instants_without_a_zone_are_utc(spark, monkeypatch, zone):
    versions = spark.sql("SELECT 1 AS k, timestamp'2024-05-01 00:00:00Z' AS t UNION ALL SELECT 2, timestamp'2024-05-01 02:00:00Z'")
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        kept = as_of(versions.withColumn("is_deleted", F.lit(False)), ["k"], "t", ["t"], dt.datetime(2024, 5, 1, 1))
        assert [r.k for r in kept.select("k").collect()] == [1]
    finally:
        monkeypatch.undo()
        time.tzset()
