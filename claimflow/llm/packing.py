"""Packing tokenized documents into sequences of fixed length, with few sequences."""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import Stage
from claimflow.llm.tokens import batch_tokens

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_lengths(count: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones after a first that takes the rest."""
    rest = count % capacity
    return [rest] * bool(rest) + [capacity] * (count // capacity)


def _cut(tokenizer_dir: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, ids in zip(batch.column(0).to_pylist(), batch_tokens(batch.column(1), tokenizer_dir), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    out.append((doc, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                    start += length
            columns = list(zip(*out, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: largest first, each into the open bin with the least room that takes it."""
    bins = np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, used = 0, 0  # room: bit g is set while a bin with g free places is open
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = room >> size
        if fits:
            gap = size + (fits & -fits).bit_length() - 1
            target = open_bins[gap].pop()
            if not open_bins[gap]:
                room ^= 1 << gap
        else:
            gap, target, used = capacity, used, used + 1
        bins[item] = target
        if left := gap - size:
            open_bins[left].append(target)
            room |= 1 << left
    return bins


def _best_exchange(give: int, fill: np.ndarray, bins: np.ndarray, sizes: np.ndarray, capacity: int, source: int) -> tuple[int, int] | None:
    """The bin that takes ``give`` and the item it hands back (-1: none), filling it most.

    Only exchanges that raise the sum of squared fills count: the bin ends
    fuller than the source bin was.
    """
    gain = give - sizes
    after = fill[bins] + gain
    ok = (gain > 0) & (after <= capacity) & (after > fill[source]) & (bins != source)
    best = int(np.argmax(np.where(ok, after, 0))) if len(ok) else 0
    swap = (int(after[best]), int(bins[best]), best) if len(ok) and ok[best] else (0, 0, 0)
    whole = fill + give
    fit = (whole <= capacity) & (whole > fill[source]) & (fill > 0)
    fit[source] = False
    target = int(np.argmax(np.where(fit, whole, 0)))
    if fit[target] and whole[target] >= swap[0]:
        return target, -1
    return swap[1:] if swap[0] else None


def empty_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search on a packing: exchange items between underfull bins until bins empty.

    From the emptiest bin up, one or two items move to another bin, alone or
    against one smaller item. Each exchange raises the sum of squared fills,
    so the search ends: when no exchange is left, or at the least possible number
    of bins.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    least = math.ceil(sizes.sum() / capacity)
    loose = np.flatnonzero(fill[bins] < capacity)
    sizes_l, bins_l = sizes[loose], bins[loose]
    count = int((fill > 0).sum())
    improved = True
    while improved and count > least:
        improved = False
        for source in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[source] < capacity and count > least and _exchange(source, fill, bins_l, sizes_l, capacity):
                improved = True
                count -= fill[source] == 0
    bins[loose] = bins_l
    return bins


def _exchange(source: int, fill: np.ndarray, bins: np.ndarray, sizes: np.ndarray, capacity: int) -> bool:
    """Make one exchange that takes items out of ``source``; false if there is none."""
    own = {}  # items of equal size are alike, so two of each size are enough
    for i in np.flatnonzero(bins == source).tolist():
        own.setdefault(int(sizes[i]), []).append(i)
    own = [i for size in sorted(own, reverse=True) for i in own[size][:2]]
    tried = set()
    for group in itertools.chain(((i,) for i in own), itertools.combinations(own, 2)):
        give = int(sizes[list(group)].sum())
        if give in tried:
            continue
        tried.add(give)
        if found := _best_exchange(give, fill, bins, sizes, capacity, source):
            target, back = found
            bins[list(group)] = target
            if back >= 0:
                bins[back] = source
                give -= int(sizes[back])
            fill[target] += give
            fill[source] -= give
            return True
    return False


def _pack(capacity: int):
    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sizes = table["length"].to_numpy()
        bins = empty_bins(sizes, best_fit(sizes, capacity), capacity)
        bins = np.unique(bins, return_inverse=True)[1]
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(bins[order], bins[order])
        offset = np.empty(len(sizes), np.int64)
        offset[order] = ends - sizes[order] - (ends - sizes[order])[first]
        table = table.drop_columns(["part"])
        return table.append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    capacity: int = 2048,
    end_id: int = 0,
    group_pieces: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its text's tokens and ``end_id``. One longer than
    ``capacity`` is cut into full pieces, with the rest as its first piece.
    Returns one row per piece: the id, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` within the sequence.

    Pieces are dealt by hash into groups of about ``group_pieces`` that are
    packed apart, best fit first and then by local search. Groups are alike in
    their mix of lengths, so each costs less than one sequence more than one
    packing of all pieces would.

    Null and empty texts are one token, ``end_id``. Repeated rows are packed
    as often as they occur, and rows without an id like any other.
    """
    stage = Stage(docs, "packing")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stage.keep(texts.mapInArrow(_cut(tokenizer_dir, capacity, end_id), PIECES))
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = dealt.groupBy("part").applyInArrow(_pack(capacity), f"{PIECES}, sequence_id long, offset long")
    return packed.withColumnRenamed("doc_id", id_col)
