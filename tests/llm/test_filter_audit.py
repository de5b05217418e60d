"""Every order of the filters, walked document by document, against the packed counts."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from claimflow.llm.filter_audit import audit_filters, document_filters, packed_outcomes, unpack
from tests.llm.rows import odd_texts, table

UPPER = "AB CD " * 150
TEXTS = {**odd_texts(), 90: UPPER, 91: UPPER, 92: "one hash # " * 80, 93: "\x0b\x0c", 94: " ".join(map(str, range(250)))}


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {name for name, hit in found.items() if hit}


def walk(docs: list[tuple[str, set[str], bool]]) -> dict[tuple, tuple]:
    """Counts of every part, order and step from sets of failed filters."""
    out, shapley = {}, {}
    for part in {p for p, _, _ in docs}:
        rows = [(f, mark) for p, f, mark in docs if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                failing = sum(name in f for f, _ in rows)
                alone = sum(f == {name} for f, _ in rows)
                out[part, order, step] = (len(left), len(gone), failing - len(gone), alone, sum(m for _, m in gone))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def audit(docs):
    part = F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("p"), F.col("doc_id") % 3))
    marks = {"lost": F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 4 == 1)}
    return audit_filters(docs, document_filters(F.col("text")), part, marks, ("E", F.coalesce("text", F.lit(""))))


def test_every_order_equals_a_walk_over_the_documents(spark):
    """Texts include nulls, blanks, copies and a very long one; a null part becomes the empty string."""
    first: dict[str, int] = {}
    for i, text in TEXTS.items():
        first[text or ""] = min(i, first.get(text or "", i))
    docs = [
        (f"p{i % 3}" if i % 3 else "", failed(text or "") | ({"E"} if first[text or ""] < i else set()), i % 4 == 1)
        for i, text in TEXTS.items()
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit(table(spark, TEXTS)).collect()}
    assert got == walk(docs)
    assert len(got) == 3 * 600


def test_empty_table_and_rows_without_or_with_equal_ids(spark):
    assert audit(table(spark, {})).count() == 0
    rows = table(spark, [(3, "x"), (3, "x"), (None, "x"), (6, "y")])
    last = audit(rows).where("filter_order = 'EABCD' and step = 1").collect()
    assert {r.part: (r.kept, r.removed) for r in last} == {"": (2, 2)}


def test_fields_hold_large_counts():
    """A count near 2**62 stays in its own field."""
    packed = packed_outcomes("AB")
    total = packed[1] * (1 << 62) + packed[3] * 5 + packed[0] * 7
    assert unpack(total, "AB").tolist() == [[(1 << 62) + 5, 0], [5, 1 << 62]]
