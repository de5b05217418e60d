"""The as-of join over tables kept in buckets by account."""

from __future__ import annotations

import re

import pytest

from claimflow.operators.asof import asof_lookup_stored, busy_keys
from claimflow.plans import jobs

from .compare import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_same_rows_as_the_shuffled_join(spark, request, folder):
    source = request.getfixturevalue(folder)
    want = jobs.claims_enrichment(spark, source)
    got = jobs.bucketed_enrichment(spark, source)
    assert got.columns == want.columns
    assert_same(spark_rows(got, got.columns), spark_rows(want, want.columns), folder)


def test_only_busy_accounts_are_shuffled(spark, sf001):
    claims = spark.createDataFrame([(i % 50, i) for i in range(500)], "account_id int, at int").selectExpr("account_id", "timestamp_seconds(at) at")
    versions = claims.selectExpr("account_id", "at as since").where("since < timestamp_seconds(90)")
    for name, rows in (("join_claims", claims), ("join_versions", versions)):
        rows.write.mode("overwrite").bucketBy(4, "account_id").saveAsTable(name)
    stored = spark.table("join_claims"), spark.table("join_versions")
    try:
        def plan(**kw):
            found = asof_lookup_stored(*stored, "account_id", "at", "since", **kw)
            assert found.count() == 500 and found.where("version.since <= at").count() == 500
            return found._jdf.queryExecution().executedPlan().toString()

        assert "Exchange" not in plan(busy=[])
        shuffled = plan(busy=[3])
        assert "Exchange" in shuffled and len(re.findall("Window ", shuffled)) > len(re.findall("Window ", plan(busy=[])))
        assert len(busy_keys(stored[0], "account_id")) == 50
    finally:
        spark.sql("DROP TABLE join_claims")
        spark.sql("DROP TABLE join_versions")
