"""Finding and removing benchmark passages in training documents.

Word windows of the benchmark items form a hash set that is broadcast. One
scan of the documents looks every window up and verifies each hit with a
second, independent hash of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import words
from claimflow.llm.storage import Stage

_SECOND = words.ALPHANUMERIC.copy()
_SECOND[_SECOND != 0] = words.mix(_SECOND[_SECOND != 0]) | np.uint64(1)
_FILTER_BITS = 22


def _windows(size: int):
    """Every window of each item: item, words in the window and its two hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, lengths, keys, checks = [], [], [], []
            for at, end, data, rows in words.pieces(batch.column(1)):
                hashes, _, _, first = words.hash_words(data, rows, words.ALPHANUMERIC)
                second = words.hash_words(data, rows, _SECOND)[0]
                for i in range(end - at):
                    a, b = int(first[i]), int(first[i + 1])
                    length = min(size, b - a)
                    if length:
                        key = words.window_hashes(hashes[a:b], length)
                        keys.append(key)
                        checks.append(words.window_hashes(second[a:b], length))
                        items += [batch.column(0)[at + i].as_py()] * len(key)
                        lengths += [length] * len(key)
            join = lambda parts: np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(lengths, pa.int32()), pa.array(join(keys)), pa.array(join(checks))],
                ["item", "length", "key", "check"],
            )

    return cut


class WindowSet:
    """Benchmark windows of all lengths, for lookup from arrays of hashes."""

    def __init__(self, rows: list[tuple[str | None, int, int, int]]):
        self.filters: dict[int, np.ndarray] = {}
        self.items: dict[tuple[int, int, int], set[str]] = {}  # empty for windows of items without an id
        for item, length, key, check in rows:
            seen = self.filters.setdefault(length, np.zeros(1 << _FILTER_BITS, bool))
            seen[key & ((1 << _FILTER_BITS) - 1)] = True
            self.items.setdefault((length, key, check), set()).update([] if item is None else [item])
        self.keys = {n: np.unique(np.array([k for size, k, _ in self.items if size == n], np.int64)) for n in self.filters}

    def look_up(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Positions whose first hash is in the set."""
        maybe = np.flatnonzero(self.filters[length][hashes & np.uint64((1 << _FILTER_BITS) - 1)])
        found = hashes[maybe].view(np.int64)
        keys = self.keys[length]
        return maybe[keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] == found]


def _scan(windows):
    """For each text: its number of words, the places of hit words, the byte spans of their runs, and the items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = windows.value
        for batch in batches:
            counts, hit, spans, items = [], [], [], []
            for at, end, data, rows in words.pieces(batch.column("_text")):
                hashes, begin, stop, first = words.hash_words(data, rows, words.ALPHANUMERIC)
                hits: dict[int, list[tuple[int, np.ndarray]]] = {}
                for length in table.filters:
                    places = table.look_up(words.window_hashes(hashes, length), length)
                    row = np.searchsorted(first, places, "right") - 1
                    inside = places + length <= first[row + 1]
                    places, row = places[inside], row[inside]
                    edges = np.flatnonzero(np.diff(row, prepend=-1, append=-1)) if len(row) else []
                    for a, b in zip(edges[:-1], edges[1:], strict=True):
                        hits.setdefault(int(row[a]), []).append((length, places[a:b]))
                counts += np.diff(first).tolist()
                for i in range(end - at):
                    covered, found = np.zeros(0, np.int64), set()
                    if i in hits:
                        a, b = int(first[i]), int(first[i + 1])
                        second = words.hash_words(data[rows[i] : rows[i + 1]], np.array([0, rows[i + 1] - rows[i]]), _SECOND)[0]
                        mark = np.zeros(b - a + 1, np.int64)
                        for length, places in hits[i]:
                            keys = words.window_hashes(hashes[a:b], length)[places - a].view(np.int64)
                            checks = words.window_hashes(second, length)[places - a].view(np.int64)
                            for pair in set(zip(keys.tolist(), checks.tolist(), strict=True)):
                                if (named := table.items.get((length, *pair))) is not None:
                                    found |= named
                                    here = places[(keys == pair[0]) & (checks == pair[1])] - a
                                    np.add.at(mark, here, 1)
                                    np.add.at(mark, here + length, -1)
                        inside = np.cumsum(mark) > 0
                        covered = np.flatnonzero(inside)
                        edge = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
                        spans.append([int(x) for s, e in zip(edge[::2], edge[1::2], strict=True) for x in (begin[a + s] - rows[i], stop[a + e - 1] - rows[i])])
                    else:
                        spans.append([])
                    hit.append(covered)
                    items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(counts, pa.int64()), pa.array(hit, pa.list_(pa.int64())), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                ["_row", "n_words", "hits", "spans", "items"],
            )

    return scan


def window_sets(benchmark: DataFrame, stage: Stage, window: int, max_broadcast: int, item_id_col: str, item_text_col: str) -> list:
    """Broadcast window sets of at most about ``max_broadcast`` windows that together hold all."""
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    windows = stage.keep(items.mapInArrow(_windows(window), "item string, length int, key long, check long").distinct())
    parts = max(1, math.ceil(windows.count() / max_broadcast))
    tables = []
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).collect()
        tables.append(stage.spark.sparkContext.broadcast(WindowSet([tuple(r) for r in rows])))
    return tables


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Where benchmark items occur in each document.

    Words are runs of ASCII letters (any case), digits and non-ASCII
    characters. A window is ``window`` consecutive words of an item; a shorter
    item is one window. Returns one row per input row: the id, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``spans`` (first byte
    and end byte of each run of hit words, in turn) and ``items`` (ids of the
    items with an occurring window, as text, sorted).

    The window set is broadcast while it has at most ``max_broadcast`` windows
    (about 300 bytes each). For a larger benchmark the documents are stored with a
    key per row, the windows are cut into parts that are broadcast and scanned for
    one after the other, and the hits are joined by that key.

    Null and empty texts have no words and no hits, and items without words have
    no windows. Windows of an item without an id count, but ``items`` leaves it
    out. Document rows without an id or with repeated ids are scanned each on its
    own. Repeated items count once by their id.
    """
    stage = Stage(docs, "benchmark-windows")
    tables = window_sets(benchmark, stage, window, max_broadcast, item_id_col, item_text_col)
    texts = docs.select(F.col(id_col).alias("_row"), F.col(text_col).cast("string").alias("_text"))
    if len(tables) == 1:
        found = texts.mapInArrow(_scan(tables[0]), _hits_schema(texts)).withColumnRenamed("_row", id_col)
    else:
        texts = stage.keep(texts.select(F.col("_row").alias("_id"), F.monotonically_increasing_id().alias("_row"), "_text"))
        keyed = texts.select("_row", "_text")
        found = _joined([stage.keep(keyed.mapInArrow(_scan(table), _hits_schema(keyed))) for table in tables])
        found = found.join(texts.select("_row", F.col("_id").alias(id_col)), "_row")
    return found.select(id_col, "n_words", F.size("hits").cast("long").alias("n_hit"), "spans", "items")


def _hits_schema(texts: DataFrame) -> str:
    return f"_row {texts.schema['_row'].dataType.simpleString()}, n_words long, hits array<long>, spans array<long>, items array<string>"


def _joined(scans: list[DataFrame]) -> DataFrame:
    """The hits of several scans of the same documents as one row per document."""
    gather = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    hits = reduce(DataFrame.union, [s.where(F.size("hits") > 0) for s in scans]).groupBy("_row")
    spans = F.flatten(F.collect_list("spans")).alias("spans")
    merged = hits.agg(gather("hits"), spans, gather("items"))
    empty = {c: F.coalesce(c, F.array().cast(t)) for c, t in merged.dtypes if c != "_row"}
    return scans[0].select("_row", "n_words").join(merged, "_row", "left").withColumns(empty)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast: int = 2_000_000,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the rows in which a benchmark window occurs.

    Hits are those of :func:`benchmark_hits`. Rows are filtered in the scan
    that finds the hits; their columns stay as they are. With several window
    sets, what each leaves is stored, so that a task holds one set at a time.
    """
    stage = Stage(docs, "benchmark-windows")
    for part, table in enumerate(window_sets(benchmark, stage, window, max_broadcast, item_id_col, item_text_col)):
        scan = _scan(table)

        def keep(batches: Iterator[pa.RecordBatch], scan=scan) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col))
                rows = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], ["_row", "_text"])
                hits = next(iter(scan([rows]))).column("hits")
                yield batch.filter(pc.equal(pc.list_value_length(hits), 0))

        docs = (stage.keep(docs) if part else docs).mapInArrow(keep, docs.schema)
    return docs


def _cut(text: str | None, spans: list[int] | None) -> str | None:
    if not spans:
        return text
    data, out, at = text.encode(), [], 0
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        out.append(data[at : max(at, start)])
        at = max(at, end)
    return b"".join([*out, data[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **params) -> DataFrame:
    """``docs`` with the hit words, and all between them, cut out of the texts.

    Takes the parameters of :func:`benchmark_hits`. Ids are taken to be
    unique; texts without a hit stay as they are.
    """
    hits = benchmark_hits(docs, benchmark, id_col=id_col, text_col=text_col, **params).where("n_hit > 0")
    hits = hits.select(F.col(id_col).alias("_bad"), F.col("spans").alias("_spans")).dropDuplicates(["_bad"])
    out = docs.join(hits, F.col(id_col).eqNullSafe(F.col("_bad")), "left")
    return out.withColumn(text_col, F.udf(_cut, "string")(F.col(text_col), F.col("_spans"))).drop("_bad", "_spans")
