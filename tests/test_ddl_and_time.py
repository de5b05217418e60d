"""Typed table declarations and record-time stamping."""

from __future__ import annotations

from claimflow.schemas import CLAIMS
from claimflow.session import new_run_dir
from claimflow.sources.ddl import PIPELINE_TABLES, create_pipeline_tables, create_table, drop_table


def test_create_and_drop_tables(spark):
    root = new_run_dir(spark, "ddl-test")
    locations = create_pipeline_tables(spark, root)
    assert set(locations) == set(PIPELINE_TABLES)
    assert spark.table("claims").schema.fieldNames() == CLAIMS.fieldNames()
    assert dict(spark.table("thirty_second_sums").dtypes)["loss_sums"] == "bigint"
    assert len(spark.table("validated_claims").columns) == 17
    create_table(spark, "claims", CLAIMS, locations["claims"], if_not_exists=True)
    for name in PIPELINE_TABLES:
        drop_table(spark, name)
    assert not spark.catalog.tableExists("claims")
