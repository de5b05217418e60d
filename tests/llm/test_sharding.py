"""Shards: equal counts, gapless slots, the same mixture, and files that read back whole."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from claimflow.llm import sharding
from claimflow.llm.sharding import shard_documents, write_shards
from claimflow.session import new_run_dir

SCHEMA = "doc_id long, source string, text string, row long, place string, shard string"


def made(spark, count: int, odd: bool = True):
    """Rows of one hot source, some small ones, many of a single row and a null one."""
    rows = []
    for i in range(count):
        source = "hot" if i % 3 == 0 else f"s{i % 5}" if i % 3 == 1 else None if i % 7 == 0 else f"own{i}"
        rows.append((i, source, f"t{i}", i, "p", "old"))
    if odd:
        rows += [(1, "hot", "t1", 1, "p", "old")] * 3 + [(None, "hot", None, None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_shards_are_equal_and_mixed(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    docs = made(spark, 1500)
    rows = shard_documents(docs, 8).collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(tuple(r)[:5] for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    single = Counter(r.shard for r in rows if r.source and r.source.startswith("own"))
    assert min(single.values()) > 30  # not all in the middle
    few = shard_documents(docs.where("source not like 'own%'"), 8).collect()
    for source in {r.source for r in few}:
        share = Counter(r.shard for r in few if r.source == source)
        assert max(share.values()) - min(share[s] for s in range(8)) <= 3


def test_blocks_change_no_row_twice_and_seeds_differ(spark):
    docs = made(spark, 300, odd=False)
    once, again, other = (
        {r.doc_id: (r.shard, r.slot) for r in shard_documents(d, 5, seed).collect()}
        for d, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert once == again != other


def test_small_and_empty_tables(spark):
    assert shard_documents(made(spark, 0, odd=False), 4).count() == 0
    assert sorted((r.slot for r in shard_documents(made(spark, 3, odd=False), 8).collect())) == [0, 0, 0]


def test_written_shards_keep_their_order(spark):
    path = new_run_dir(spark, "shards")
    sharded = shard_documents(made(spark, 200), 3)
    write_shards(sharded, path)
    back = spark.read.parquet(path)
    assert Counter(map(str, back.select(sharded.columns).collect())) == Counter(map(str, sharded.collect()))
    one = spark.read.parquet(f"{path}/shard=1").coalesce(1).selectExpr("slot", "input_file_name() AS file").collect()
    assert [r.slot for r in sorted(one, key=lambda r: (r.file.rsplit("/", 1)[-1], r.slot))] == list(range(len(one)))
