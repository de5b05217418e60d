"""Generic operators against brute-force Python on small, awkward inputs.

Bucket and block sizes are set tiny so that every multi-bucket and
multi-block path runs. All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from claimflow.operators.asof import asof_lookup
from claimflow.operators.conform import conform
from claimflow.operators.routing import first_route, route_labels
from claimflow.operators.sequence import global_row_number, prior_max
from claimflow.operators.versions import latest_per_key, with_validity
from claimflow.schemas import WINDOW_SUMS

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _ts(sec):
    return None if sec is None else BASE + dt.timedelta(seconds=sec)


def _random_inputs(seed: int):
    rnd = random.Random(seed)
    keys = [1, 2, 3, None]
    versions = []
    used = set()
    for seq in range(60):
        k = rnd.choice([1, 1, 1, 2, 3])  # key 1 is hot
        t = rnd.randrange(0, 400)
        if (k, t) in used:
            continue
        used.add((k, t))
        versions.append((k, _ts(t), seq, rnd.choice(["a", None, "b"])))
    facts = [(i, rnd.choice(keys + [7]), _ts(rnd.choice([None] + list(range(-5, 420))))) for i in range(200)]
    return facts, versions


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_seconds", [7, 60, 3600])
def test_asof_lookup_equals_brute_force(spark, seed, bucket_seconds):
    facts, versions = _random_inputs(seed)
    fdf = spark.createDataFrame(facts, "fid int, k int, t timestamp")
    vdf = spark.createDataFrame(versions, "k int, vt timestamp, seq int, attr string")
    got = {
        r["fid"]: (None if r["version"] is None else r["version"]["seq"], r["key_known"])
        for r in asof_lookup(fdf, vdf, "k", "t", "vt", tiebreak="seq", bucket_seconds=bucket_seconds).collect()
    }
    want = {}
    for fid, k, t in facts:
        cands = [v for v in versions if k is not None and v[0] == k and t is not None and v[1] <= t]
        best = max(cands, key=lambda v: (v[1], v[2]), default=None)
        known = k is not None and any(v[0] == k for v in versions)
        want[fid] = (None if best is None else best[2], known)
    assert got == want


def test_asof_lookup_keeps_repeated_facts_and_ties(spark):
    fdf = spark.createDataFrame([(1, 5, _ts(10)), (1, 5, _ts(10))], "fid int, k int, t timestamp")
    vdf = spark.createDataFrame([(5, _ts(10), 1), (5, _ts(10), 3), (5, _ts(11), 4)], "k int, vt timestamp, seq int")
    rows = asof_lookup(fdf, vdf, "k", "t", "vt", tiebreak="seq").collect()
    assert [r["version"]["seq"] for r in rows] == [3, 3]


def test_latest_per_key_keeps_whole_row(spark):
    df = spark.createDataFrame(
        [(1, 1, "x"), (1, 2, None), (2, 1, "y"), (2, 1, "y")], "k int, t int, v string"
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert got == [(1, 2, None), (2, 1, "y")]


@pytest.mark.parametrize("bucket_seconds", [5, 3600])
def test_with_validity_equals_brute_force(spark, bucket_seconds):
    _, versions = _random_inputs(4)
    vdf = spark.createDataFrame(versions, "k int, vt timestamp, seq int, attr string")
    got = {
        (r["k"], r["seq"]): r["valid_to"]
        for r in with_validity(vdf, "k", "vt", tiebreak="seq", bucket_seconds=bucket_seconds).collect()
    }
    want = {}
    for k, t, seq, _ in versions:
        later = [v[1] for v in versions if v[0] == k and v[1] > t]
        want[(k, seq)] = min(later).replace(tzinfo=None) if later else None
    assert got == want


@pytest.mark.parametrize("block", [3, 1000])
def test_blockwise_rank_and_prior_max(spark, block):
    rnd = random.Random(7)
    order = rnd.sample(range(0, 200), 60)
    rows = [(o, rnd.choice([None, rnd.randrange(100)])) for o in order]
    df = spark.createDataFrame(rows, "o long, v int")
    ranks = {r["o"]: r["rank"] for r in global_row_number(df, "o", "rank", block_size=block).collect()}
    assert ranks == {o: i + 1 for i, o in enumerate(sorted(order))}
    prior = {r["o"]: r["pm"] for r in prior_max(df, "o", "v", "pm", block_size=block).collect()}
    for o, _ in rows:
        earlier = [v for oo, v in rows if oo < o and v is not None]
        assert prior[o] == (max(earlier) if earlier else None)


def test_routing_labels_never_null_and_first_route(spark):
    df = spark.createDataFrame([(1, None), (5, 2), (None, None)], "a int, b int")
    rules = {"big": F.col("a") > 3, "has_b": F.col("b").isNotNull(), "small": F.col("a") <= 3}
    rows = df.select(route_labels(rules).alias("r"), first_route(rules, "none").alias("f")).collect()
    assert [r["r"] for r in rows] == [["small"], ["big", "has_b"], []]
    assert [r["f"] for r in rows] == ["small", "big", "none"]


def test_conform_binds_by_position_and_rejects_mismatch(spark):
    df = spark.createDataFrame([(_ts(0), _ts(30), 5)], "a timestamp, b timestamp, c int")
    out = conform(df, WINDOW_SUMS)
    assert out.columns == ["window_start", "window_end", "loss_sums"]
    assert dict(out.dtypes)["loss_sums"] == "bigint"
    with pytest.raises(ValueError):
        conform(df.select("a", "b"), WINDOW_SUMS)
