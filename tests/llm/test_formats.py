"""Packing, preference pairs and the fixity audit on small made-up rows."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm.fixity import audit_copies, warc_record
from claimflow.llm.packing import best_fit, empty_bins, pack_documents
from claimflow.llm.preferences import format_preferences
from tests.llm.rows import odd_texts, table


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = odd_texts() | {900: "it's  a  b 　 c<|endoftext|> é à 12 3a!? \n\n x"}
    rows = pack_documents(table(spark, texts), folder, capacity=256, group_pieces=30).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert [p.start for p in pieces[i]] == np.cumsum([0, *(p.length for p in pieces[i][:-1])]).tolist()
        assert sum(p.length for p in pieces[i]) == len(ids) and {p.length for p in pieces[i][1:]} <= {256}
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces[i])
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places[:-1])]).tolist()
        assert sum(p[1] for p in places) <= 256
    assert pack_documents(table(spark, {}), folder).count() == 0


def test_local_search_empties_bins():
    """Best fit leaves 4+3, 4+3, 3+3 in bins of 10; exchanging makes two full bins."""
    sizes = np.array([4, 4, 3, 3, 3, 3])
    start = np.array([0, 1, 0, 1, 2, 2])
    assert len(set(empty_bins(sizes, start, 10).tolist())) == 2
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 1500, 2000)
    first = best_fit(sizes, 2048)
    after = empty_bins(sizes, first, 2048)
    assert np.bincount(after, sizes).max() <= 2048
    assert len(set(after.tolist())) <= first.max() + 1


def test_local_search_leaves_no_exchange():
    """Brute force over every move, one-for-one and two-for-one exchange between all bins."""
    rng = np.random.default_rng(3)
    stuck = 0
    for _ in range(150):
        sizes = rng.integers(1, 40, 18)
        after = empty_bins(sizes, rng.permutation(18) // 2 if sizes.max() < 20 else np.arange(18), 40)
        fill = np.bincount(after, sizes, 18)
        assert fill.max() <= 40 and fill.sum() == sizes.sum()
        if (fill > 0).sum() == -(-sizes.sum() // 40):
            continue
        stuck += 1
        for give in [*itertools.combinations(range(18), 1), *itertools.combinations(range(18), 2)]:
            source = after[give[0]]
            if any(after[i] != source for i in give):
                continue
            for target in set(after.tolist()) - {source}:
                for back in [None, *np.flatnonzero(after == target)]:
                    gain = sizes[list(give)].sum() - (0 if back is None else sizes[back])
                    a, b = fill[source] - gain, fill[target] + gain
                    assert max(a, b) > 40 or a**2 + b**2 <= fill[source] ** 2 + fill[target] ** 2
    assert stuck


def test_preference_pairs_share_the_longest_prefix(spark):
    """The chat turns are made up for the test."""
    schema = "conv_id long, turn long, role string, text string, score int"
    shared = [(1, 0, "user", "hi <|end|>", 1), (1, 1, "assistant", "hello", 1), (1, 2, "user", "more", 1)]
    chosen = [*shared, (1, 3, "assistant", "good"), (1, 4, "user", "thanks"), (2, 0, None, None), (3, 0, "user", "only here")]
    rejected = [*shared, shared[0], (1, 3, "assistant", "bad"), (2, 0, None, None), (2, 1, "assistant", "x"), (None, 0, "user", "y")]
    make = lambda rows: spark.createDataFrame([(*r[:4], 1) for r in rows], schema)
    rows = {r.conv_id: r for r in format_preferences(make(chosen), make(rejected)).collect()}
    assert set(rows) == {1, 2}
    one = rows[1]
    assert one.prompt == "<|user|>\nhi < |end|><|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nmore<|end|>\n"
    assert one.chosen == "<|assistant|>\ngood<|end|>\n<|user|>\nthanks<|end|>\n"
    assert [one.chosen[m.start : m.end] for m in one.chosen_mask] == ["good<|end|>"]
    assert [one.rejected[m.start : m.end] for m in one.rejected_mask] == ["bad<|end|>"]
    assert one.usable and not rows[2].usable and rows[2].chosen == "" and rows[2].prompt_turns == 1


def test_audit_finds_exactly_the_damaged_records(spark):
    """The second copy is deliberately damaged for the test."""
    pages = spark.range(600).withColumns({"file": F.col("id") % 3, "offset": F.col("id") * 97, "url": F.lit("http://a.example/")})
    first = pages.withColumn("record", warc_record(F.col("id"), F.col("url"), F.concat(F.lit("page "), F.col("id"))))
    changed = F.when(F.col("id").isin(5, 599), F.lit("x").cast("binary")).otherwise(F.col("record"))
    second = first.where("id != 300").withColumn("record", changed).union(first.where("id = 7").withColumn("offset", F.lit(10**6).cast("long")))
    found = {(r.offset, r.status) for r in audit_copies(first, second, range_bytes=1000, fanout=3).collect()}
    assert found == {(5 * 97, "changed"), (599 * 97, "changed"), (300 * 97, "missing_in_second"), (10**6, "missing_in_first")}
    assert audit_copies(first, first).count() == 0
    assert audit_copies(first.where("false"), first.where("false")).count() == 0
    assert first.where("id = 0").first().record.endswith(b"Content-Length: 6\r\n\r\npage 0\r\n\r\n")


def test_records_that_only_moved_are_not_damage(spark):
    """Copies written end to end; the second is deliberately damaged for the test."""
    def copy(bodies):
        rows, at = [], defaultdict(int)
        for i, body in bodies:
            record = f"WARC/1.0\r\nWARC-Record-ID: <urn:record:{i}>\r\n\r\n{body}".encode() if i >= 0 else body.encode()
            rows.append((i % 2, at[i % 2], record))
            at[i % 2] += len(record)
        return rows, spark.createDataFrame(rows, "file int, offset long, record binary")

    bodies = [(i, f"page {i} " * (i % 7)) for i in range(200)] + [(-2, "same"), (-2, "same"), (-2, "same")]
    damaged = [(i, body + "!" * (i == 20)) for i, body in bodies if i not in (4, 101)][:-1] + [(-1, "new")]
    (one, first), (two, second) = copy(bodies), copy(damaged)
    found = {(r.file, r.offset, r.second_offset, r.status) for r in audit_copies(first, second, range_bytes=500, fanout=3).collect()}
    at = {r[2]: r[1] for r in one}
    place = lambda rows, text: next(r[1] for r in rows if text in r[2])
    assert found == {
        ("0", place(one, b":4>"), None, "missing_in_second"),
        ("1", place(one, b":101>"), None, "missing_in_second"),
        ("0", place(one, b":20>"), place(two, b":20>"), "changed"),
        ("0", at[b"same"], None, "missing_in_second"),
        ("1", place(two, b"new"), place(two, b"new"), "missing_in_first"),
    }
