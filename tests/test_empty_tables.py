"""Every batch job runs on tables without rows."""

from __future__ import annotations

import inspect

import pytest

from claimflow.plans import jobs
from claimflow.schemas import INPUT_SCHEMAS
from claimflow.session import new_run_dir

JOBS = [
    name
    for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(job).parameters)[:2] == ["spark", "source_dir"]
]


@pytest.fixture(scope="module")
def empty(spark):
    root = new_run_dir(spark, "empty-tables")
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_without_rows(spark, empty, name):
    """Only the catalog report and the message summary may have rows then."""
    rows = getattr(jobs, name)(spark, empty).collect()
    if name == "claim_tables_catalog":
        assert [(r.row_count, r.total_loss or 0) for r in rows] == [(0, 0)] * 9
    else:
        assert rows == []
