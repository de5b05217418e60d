"""How document filters interact: what each step removes under every order of the filters.

A document is described by its mask: which filters it fails. For every order
of the filters, the mask says at which step the document goes. All those
answers are packed into one big integer per mask, one 64-bit field for each
order and step, so that adding the integers of many documents counts every
step of every order at once. No field can overflow into the next below 2**64
documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import Stage

FIELD_BYTES = 8


def filter_orders(filters: str) -> list[str]:
    """Every order of the filters, each named by one letter."""
    return ["".join(order) for order in permutations(filters)]


def packed_outcomes(filters: str) -> list[int]:
    """For each mask, the integer whose field for an order and step is 1 where that step removes it.

    Bit ``i`` of a mask is set if the document fails ``filters[i]``.
    """
    orders = filter_orders(filters)
    packed = []
    for mask in range(1 << len(filters)):
        failed = {name for i, name in enumerate(filters) if mask >> i & 1}
        fields = np.zeros((len(orders), len(filters)), "<u8")
        for row, order in enumerate(orders):
            step = next((s for s, name in enumerate(order) if name in failed), None)
            if step is not None:
                fields[row, step] = 1
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def unpack(total: int, filters: str) -> np.ndarray:
    """Documents removed, by order and step, from a sum of packed outcomes."""
    orders = len(filter_orders(filters))
    data = total.to_bytes(orders * len(filters) * FIELD_BYTES, "little")
    return np.frombuffer(data, "<u8").astype(np.int64).reshape(orders, len(filters))


def step_counts(masks: pd.DataFrame, filters: str, marks: list[str]) -> pd.DataFrame:
    """Every order's steps for one part, from its documents' ``mask`` and ``n`` (how many have it)."""
    packed = packed_outcomes(filters)

    def removed(weight: pd.Series) -> np.ndarray:
        return unpack(sum(packed[m] * int(n) for m, n in zip(masks["mask"], weight, strict=True)), filters)

    orders = filter_orders(filters)
    here = removed(masks["n"])
    letter = np.array([[filters.index(name) for name in order] for order in orders])
    # A filter put first removes all that fail it; put last, only what no other filter fails.
    fails = np.zeros(len(filters), np.int64)
    fails[letter[:, 0]] = here[:, 0]
    alone = np.zeros(len(filters), np.int64)
    alone[letter[:, -1]] = here[:, -1]
    shapley = np.bincount(letter.ravel(), np.zeros(letter.size), len(filters)).astype(np.int64)
    np.add.at(shapley, letter, here)
    columns = {
        "filter_order": np.repeat(orders, len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
        "kept": int(masks["n"].sum()) - here.cumsum(axis=1),
        "removed": here,
        "redundant": fails[letter] - here,
        "unique_fails": alone[letter],
        **{mark: removed(masks[mark]) for mark in marks},
        "shapley": shapley[letter],
    }
    return pd.DataFrame({name: values.ravel() for name, values in columns.items()})


def audit_filters(
    docs: DataFrame,
    fails: Mapping[str, Column],
    part: Column,
    marks: Mapping[str, Column] | None = None,
    repeats: tuple[str, Column] | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """What every step removes, for all orders of the filters and each value of ``part``.

    ``fails`` names each filter by one letter and gives the condition on which
    it rejects a document; null counts as passing. ``repeats`` names one more
    filter and a value, such as the text or its digest: it rejects documents
    that share the value with a document of smaller id, in any part and whether
    or not that one is removed. A null ``part`` counts as the empty string.

    Returns for each part one row per ``filter_order`` and ``step`` (from 1),
    zeros included, with these counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier),
    ``unique_fails`` (failing its filter only), one column for each of ``marks``
    (removed by the step and meeting that condition) and ``shapley`` (removed by
    the step's filter, summed over all orders).

    An empty table gives no rows. Rows that repeat an id are documents of their
    own; of rows that share both the value and its smallest id, one counts as
    the first and the others as repeats. Rows without an id come after all
    others. Columns that no argument names are not read.
    """
    marks = dict(marks or {})
    filters = "".join(fails) + (repeats[0] if repeats else "")
    mask = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails.values())), F.lit(0))
    names = ["part", "mask", *[f"mark{i}" for i in range(len(marks))]]
    key = [F.coalesce(part.cast("string"), F.lit("")), mask, *[F.coalesce(m, F.lit(False)) for m in marks.values()]]
    described = [value.alias(name) for name, value in zip(names, key, strict=True)]
    if repeats:
        rank = F.struct(F.col(id_col).isNull().alias("late"), F.col(id_col).alias("id"))
        rows = Stage(docs, "filter-audit").keep(docs.select(*described, rank.alias("rank"), repeats[1].alias("value")))
        # Every value has one first document and all others repeat it, so both can
        # be counted without joining the documents to their groups.
        firsts = rows.groupBy("value").agg(F.min(F.struct("rank", *names)).alias("first")).select("first.*")
        once = firsts.groupBy(*names).count()
        as_repeat = F.col("mask") + F.lit(1 << len(fails))
        masks = (
            rows.groupBy(*names).count().withColumn("mask", as_repeat)
            .unionByName(once.withColumns({"mask": as_repeat, "count": -F.col("count")}))
            .unionByName(once)
        )
    else:
        masks = docs.select(*described).groupBy(*names).count()
    marked = [F.sum(F.when(F.col(f"mark{i}"), F.col("count")).otherwise(0)).alias(mark) for i, mark in enumerate(marks)]
    masks = masks.groupBy("part", "mask").agg(F.sum("count").alias("n"), *marked)

    counted = list(marks)

    def steps(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = step_counts(rows, filters, counted)
        out.insert(0, "part", key[0])
        return out

    longs = "".join(f", `{name}` long" for name in ["kept", "removed", "redundant", "unique_fails", *counted, "shapley"])
    return masks.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int{longs}")


def document_filters(text: Column) -> dict[str, Column]:
    """Conditions on which common text filters reject a document.

    A: fewer than 200 words. B: under half of the words are distinct. C: over
    3 % of the characters are A-Z. D: holds any of ``#$%&*|``. Words end at ASCII
    white space only and keep their case; a null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t\\n\\x0b\\f\\r]+"), "")
    count, distinct = F.size(words).cast("long"), F.size(F.array_distinct(words)).cast("long")
    chars = F.char_length(text).cast("long")
    upper = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": count < 200,
        "B": 100 * distinct < 50 * count,
        "C": 100 * upper > 3 * chars,
        "D": text.rlike("[#$%&*|]"),
    }
