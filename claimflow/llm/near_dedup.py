"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

Each document's word shingles are sampled by ``bands * rows`` MinHash
functions. Documents that agree on all samples of one band become candidates.
Inside a candidate cluster the same samples, folded into a parity bitmap (an
odd sketch), rule out most pairs: the bits set in the XOR of two bitmaps tell
how many samples differ, precisely so at high similarity. Every remaining pair
is confirmed on the full shingle sets before it counts as a link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import words
from claimflow.llm.components import connected_components
from claimflow.llm.storage import Stage


@dataclass(frozen=True)
class NearDedup:
    """Parameters of near-duplicate detection.

    shingle: words in a shingle. percent: least similarity, as 100 * shared
    shingles / all shingles. bands, rows: a pair at 80 % similarity is missed
    with probability (1 - 0.8**rows)**bands, 1e-7 by default. sketch_bits: size
    of the parity bitmap. group_shingles: shingles compared in one task; larger
    clusters are cut into blocks and every pair of blocks is compared.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    sketch_bits: int = 512
    group_shingles: int = 2_000_000

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @property
    def most_flips(self) -> int:
        """Set bits in the XOR of two sketches that a wanted pair stays below (six deviations)."""
        far = 1 - self.percent / 100
        apart = self.samples * far + 6 * math.sqrt(self.samples * far * (1 - far)) + 1
        return math.ceil(self.sketch_bits / 2 * (1 - math.exp(-4 * apart / self.sketch_bits)) + 3 * math.sqrt(self.sketch_bits) / 2)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, _, data, rows in words.pieces(column):
        hashes, _, _, first = words.hash_words(data, rows, words.SPACED)
        windows = words.window_hashes(hashes, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield words.distinct(windows[a : b - size + 1]) if b - a >= size else words.window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def minhashes(sets: list[np.ndarray], samples: int) -> np.ndarray:
    """One row of minima for each sampling function, one column for each non-empty set."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, samples, dtype=np.uint32)
    out = np.empty((samples, len(sets)), np.uint32)
    first = 0
    while first < len(sets):
        end, size = first, 0
        while end < len(sets) and (end == first or size + len(sets[end]) <= 200_000):
            size += len(sets[end])
            end += 1
        values = np.concatenate(sets[first:end]).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[first : end - 1])])
        for i in range(samples):
            out[i, first:end] = np.minimum.reduceat(values * factors[i] + shifts[i], starts)
        first = end
    return out


def odd_sketches(minima: np.ndarray, bits: int) -> np.ndarray:
    """Parity bitmaps: each sample flips one bit of its document's row."""
    out = np.zeros((minima.shape[1], -(-bits // 64)), np.uint64)
    every = np.arange(len(out))
    for i, row in enumerate(minima):
        bit = words.mix(row.astype(np.uint64) + np.uint64(i << 33)) % np.uint64(bits)
        out[every, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
    return out


def _signatures(p: NearDedup):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), p.shingle))
            full = [s for s in sets if len(s)]
            minima = minhashes(full, p.samples) if full else np.zeros((p.samples, 0), np.uint32)
            keys = np.zeros((len(full), p.bands), np.uint64)
            for i, row in enumerate(minima):
                keys[:, i // p.rows] = words.mix(keys[:, i // p.rows] + row + np.uint64(i << 33))
            where = np.cumsum([0, *(p.bands * bool(len(s)) for s in sets)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(where, pa.int32()), pa.array(keys.view(np.int64).ravel())),
                ],
                ["id", "n_shingles", "digest", "bands"],
            )

    return sign


def link_cluster(sets: list[np.ndarray], p: NearDedup) -> np.ndarray:
    """For each set, the first set that it reaches over confirmed links.

    Each set leaves the queue once and is compared with the sets not reached
    so far, so a group of mutual copies costs one pass, and no pair of sets
    that are apart goes unseen.
    """
    count = len(sets)
    root = np.arange(count)
    size = np.array([len(s) for s in sets])
    sketches = odd_sketches(minhashes(sets, p.samples), p.sketch_bits)
    left = np.arange(count)
    while len(left):
        origin, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            flips = np.bitwise_count(sketches[left] ^ sketches[at]).sum(axis=1)
            small, large = np.minimum(size[left], size[at]), np.maximum(size[left], size[at])
            near = np.flatnonzero((flips <= p.most_flips) & (100 * small >= p.percent * large))
            reached = []
            for i in near.tolist():
                other = left[i]
                spot = np.searchsorted(sets[at], sets[other])
                spot[spot == size[at]] = 0
                shared = int(np.count_nonzero(sets[at][spot] == sets[other]))
                if 100 * shared >= p.percent * (size[at] + size[other] - shared):
                    reached.append(i)
            found = left[reached]
            root[found] = origin
            queue.extend(found.tolist())
            left = np.delete(left, reached)
    return root


def _confirm(p: NearDedup):
    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
        ids, cluster = table["id"].to_numpy(), table["cluster"].to_numpy()
        sets = list(shingle_sets(table["text"], p.shingle))
        out = np.empty(len(ids), np.int64)
        edges = np.flatnonzero(np.diff(cluster, prepend=cluster[:1] - 1, append=cluster[-1:] + 1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            out[a:b] = ids[a:b][link_cluster(sets[a:b], p)]
        return pa.table({"a": ids, "b": out})

    return confirm


def _candidate_links(distinct: DataFrame, stage: Stage) -> DataFrame:
    """Links that connect all documents of a bucket (same samples in one band) with its least id."""
    bands = distinct.select("id", F.explode("bands").alias("key"))
    bucket = bands.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    bucket = stage.keep(bucket.where("low < high"))
    rest = bands.join(bucket.where("n > 2").select("key", "low"), "key").select(F.col("id").alias("a"), F.col("low").alias("b"))
    return bucket.select(F.col("high").alias("a"), F.col("low").alias("b")).union(rest)


def near_duplicates(docs: DataFrame, params: NearDedup | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles are similar enough, directly or over others.

    Words end at ASCII white space and A-Z count as a-z. Returns one row per
    input row: the id, ``n_shingles`` (distinct shingles of the whole text),
    ``component_id`` (the least id that links reach, itself included) and
    ``kept`` (whether it is that least id). Other columns of ``docs`` are not
    read.

    Null and empty texts have no shingles, are linked with nothing and are
    kept. Rows repeated under one id get equal results. A row without an id is
    returned with a null component and kept. An empty table gives no rows.
    """
    p = params or NearDedup()
    stage = Stage(docs, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stage.keep(texts.mapInArrow(_signatures(p), "id long, n_shingles long, digest binary, bands array<long>"))

    copies = signed.where("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    copies = stage.keep(copies)
    distinct = signed.join(copies, ["digest", "id"], "left_semi").dropDuplicates(["id"])
    clusters = connected_components(_candidate_links(distinct, stage), stage)
    members = stage.keep(
        clusters.withColumnRenamed("node", "id")
        .join(signed.select("id", "n_shingles").dropDuplicates(["id"]), "id")
        .select("id", F.col("component").alias("cluster"), "n_shingles")
    )
    links = stage.keep(_compare(members, texts, p))
    linked = connected_components(links, stage)

    groups = copies.join(linked, copies["id"] == linked["node"], "left").select(
        "digest", F.coalesce("component", copies["id"]).alias("component_id")
    )
    own = F.coalesce("component_id", "id")
    return (
        signed.select("id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), own).alias("component_id"),
            F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
        )
    )


def _compare(members: DataFrame, texts: DataFrame, p: NearDedup) -> DataFrame:
    """Confirmed links (``a``, ``b``) within every candidate cluster.

    Small clusters share tasks. A cluster above ``group_shingles`` is cut into
    blocks by id, and each pair of its blocks is compared in a task of its own.
    """
    half = p.group_shingles // 2
    size = members.groupBy("cluster").agg(F.sum("n_shingles").alias("size"))
    size = size.withColumn("blocks", F.when(F.col("size") <= p.group_shingles, F.lit(1)).otherwise(F.ceil(F.col("size") / half)).cast("int"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(1, math.ceil(total / half))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = (
        members.join(size, "cluster")
        .withColumn("block", block)
        .withColumn("other", F.explode(every))
        .select(
            "id",
            "cluster",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.col("cluster")).alias("part"),
            F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "other")).alias("i"),
            F.greatest("block", "other").alias("j"),
        )
    )
    return texts.join(placed.hint("merge"), "id").groupBy("part", "i", "j").applyInArrow(_confirm(p), "a long, b long")
