"""Every job that has expected-result SQL returns exactly the expected rows.

The SQL (claimflow/plans/sql) states each result independently in DuckDB
over the same tables. Jobs are compared at sf0.01 and on the small table set
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from claimflow.plans import jobs
from claimflow.plans.sql import expected_sql_all
from claimflow.streaming import jobs as stream_jobs

from .compare import assert_same, duck, duck_rows, spark_rows

EXPECTED = expected_sql_all()

# processing-time versions depend on the clock, so they have no expected-result SQL.
NAMES = sorted(EXPECTED)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    df = getattr(jobs if hasattr(jobs, name) else stream_jobs, name)(spark, source)
    cols = df.columns
    want = duck_rows(duck(source), EXPECTED[name], cols)
    got = spark_rows(df, cols)
    assert_same(got, want, f"{name} on {folder}")
