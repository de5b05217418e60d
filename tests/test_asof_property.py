"""Property: the as-of join equals brute force on generated inputs.

Keys and times come from tiny domains so that ties, bucket edges, missing
keys and facts before any version occur often. The inputs are generated.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimflow.operators.asof import asof_lookup

BASE = dt.datetime(2024, 1, 1)

keys = st.one_of(st.none(), st.integers(0, 3))
times = st.one_of(st.none(), st.integers(0, 40))
facts_st = st.lists(st.tuples(keys, times), max_size=25)
versions_st = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40), st.integers(0, 5)), max_size=15)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=facts_st, versions=versions_st, bucket=st.sampled_from([3, 10, 3600]), busy=st.sampled_from([None, [], [1, 2]]))
def test_asof_matches_brute_force(spark, facts, versions, bucket, busy):
    def ts(s):
        return None if s is None else BASE + dt.timedelta(seconds=s)

    fdf = spark.createDataFrame(
        [(i, k, ts(t)) for i, (k, t) in enumerate(facts)], "fid int, k int, t timestamp"
    )
    vdf = spark.createDataFrame(
        [(k, ts(t), seq) for k, t, seq in versions], "k int, vt timestamp, seq int"
    )
    got = {
        r["fid"]: None if r["version"] is None else (r["version"]["vt"], r["version"]["seq"])
        for r in asof_lookup(fdf, vdf, "k", "t", "vt", tiebreak="seq", bucket_seconds=bucket, busy=busy).collect()
    }
    want = {}
    for i, (k, t) in enumerate(facts):
        cands = [(vt, seq) for vk, vt, seq in versions if k is not None and t is not None and vk == k and vt <= t]
        best = max(cands, default=None)
        want[i] = None if best is None else (ts(best[0]), best[1])
    assert got == want
