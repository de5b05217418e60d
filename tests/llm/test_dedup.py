"""Near-duplicate groups, components, repeated lines and benchmark hits against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from claimflow.llm.components import connected_components
from claimflow.llm.decontaminate import benchmark_hits, remove_contaminated, remove_passages
from claimflow.llm.line_dedup import dedup_lines
from claimflow.llm.near_dedup import NearDedup, near_duplicates, odd_sketches
from claimflow.llm.storage import Stage
from tests.llm.rows import odd_texts, sentence, table


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def root(parent: dict, x: int) -> int:
    while parent[x] != x:
        x = parent[x]
    return x


def expected_groups(texts: dict, size: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        count = max(len(words) - size + 1, min(1, len(words)))
        sets[i] = {tuple(words[k : k + size]) for k in range(count)}
    parent = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root(parent, i), root(parent, j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(parent, i), root(parent, i) == i) for i in texts}


@pytest.mark.parametrize("group_shingles", [2_000_000, 300])
def test_near_duplicates_equal_brute_force(spark, group_shingles):
    """With the small limit, clusters are cut into blocks that are compared in pairs."""
    texts = odd_texts()
    params = NearDedup(shingle=4, group_shingles=group_shingles)
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(table(spark, texts), params).collect()}
    assert got == expected_groups(texts, 4)


def test_near_duplicates_of_odd_tables(spark):
    rows = near_duplicates(table(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (0, None)])).collect()
    assert len(rows) == 4
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(None, None, True), (0, 0, True), (1, 1, True)}
    assert near_duplicates(table(spark, {})).count() == 0


def test_odd_sketch_flips_follow_the_differing_samples():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 32, (200, 2), dtype=np.uint32)
    a[30:, 1] = a[30:, 0]
    x, y = odd_sketches(a, 512)
    assert 0 < np.bitwise_count(x ^ y).sum() <= 60
    assert np.bitwise_count(x ^ y).sum() < NearDedup().most_flips


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(6, 15)] + [(3, 3), (None, 4), (5, 6), (6, 5)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {tuple(r) for r in connected_components(df, Stage(df, "test")).collect()}
    assert got == {(i, 20) for i in range(20, 61)} | {(i, 5) for i in range(5, 15)}


def test_repeated_lines_equal_brute_force(spark):
    texts = odd_texts()
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    out = dedup_lines(table(spark, texts))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()} == want
    assert sum(w[2] for w in want.values()) >= 3
    assert dedup_lines(table(spark, {})).count() == 0


def test_lines_keep_columns_of_any_name(spark):
    line = "a line that is long enough"
    names = ["_doc", "_drop", "_lines", "doc", "row", "h", "keeper", "drop"]
    rows = [(i, line, *range(len(names))) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    out = dedup_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(map(tuple, out.collect())) == [(i, line if i == 3 else "", *range(len(names)), 1, int(i < 3)) for i in range(4)]


def test_lines_do_not_depend_on_the_number_of_batches(spark):
    docs = table(spark, odd_texts(4))
    results = [sorted(map(tuple, dedup_lines(docs, batches=n, fanout=2).select("doc_id", "text").collect())) for n in (1, 5)]
    assert results[0] == results[1]


def expected_hits(texts: dict, items: dict) -> dict:
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    windows = defaultdict(set)
    for item, text in items.items():
        words = find(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(str(item))
    want = {}
    for i, text in texts.items():
        words, hit, found = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if named := windows.get(tuple(words[k : k + size])):
                    found |= named
                    hit |= set(range(k, k + size))
        want[i] = (len(words), len(hit), sorted(found))
    return want


@pytest.mark.parametrize("max_broadcast", [1_000_000, 40])
def test_benchmark_hits_equal_brute_force(spark, max_broadcast):
    """With the small limit, the benchmark is scanned in several parts."""
    texts = odd_texts()
    long = sorted(t for t in texts.values() if t and len(t) > 200)
    items = {1: long[0][10:200], 2: "one two", 3: "", 4: None, 10: long[3] + " more", 11: "té"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = benchmark_hits(table(spark, texts), benchmark, max_broadcast=max_broadcast).collect()
    want = expected_hits(texts, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    kept = remove_contaminated(table(spark, texts), benchmark, max_broadcast=max_broadcast)
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[1]}


@pytest.mark.parametrize("max_broadcast", [1_000_000, 2])
def test_hits_need_no_ids(spark, max_broadcast):
    """Rows without an id or sharing one are told apart, and items without an id count, at every size."""
    rng = random.Random(5)
    passage, other = sentence(rng, 12), sentence(rng, 14)
    benchmark = spark.createDataFrame([(None, passage), ("b", other)], "item_id string, text string")
    docs = table(spark, [(None, passage), (1, "clean words only"), (1, other), (1, f"x {passage} {other}"), (None, None)])
    got = benchmark_hits(docs, benchmark, max_broadcast=max_broadcast).collect()
    rows = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in got)
    assert rows == [(0, 0, 0, []), (0, 12, 12, []), (1, 3, 0, []), (1, 14, 14, ["b"]), (1, 27, 26, ["b"])]
    left = remove_contaminated(docs, benchmark, max_broadcast=max_broadcast).collect()
    assert sorted(str(r.text) for r in left) == ["None", "clean words only"]


def test_passages_are_cut_out(spark):
    passage = sentence(random.Random(3), 12)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    out = remove_passages(table(spark, {1: f"Before, {passage}; after é.", 2: "clean", 3: None}), benchmark)
    assert {r.doc_id: r.text for r in out.collect()} == {1: "Before, ; after é.", 2: "clean", 3: None}
