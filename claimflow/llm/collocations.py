"""Phrases whose words occur together far more often than apart, mined in shards.

A phrase found often enough in the whole corpus is found, in at least one of
``shards`` parts of it, with its share of that support. So every shard is mined
completely at the lowered support, and what is frequent in any of them is kept if
the counts of all shards together reach the whole support. These steps work on
hashes: their result is a bitmap of fixed size that holds every frequent phrase
and a few others, which are then counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import Stage
from claimflow.llm.words import byte_table, distinct, hash_words, mix, pieces, window_hashes

BREAKS = b".,;:!?\n\x0b\f\r"
_WORDS = byte_table(b" \t" + BREAKS)
_BREAK = np.isin(np.arange(256), list(BREAKS))

# Bits of a phrase's key while shards are mined. Phrases that share a key are
# taken for one, so at worst some are counted that are not frequent. The fewer
# bits, the fewer bytes the sorted keys take.
KEY_BITS = 35

# Bits of the bitmap of frequent phrases: 32 MB at any input size.
FILTER_BITS = 28

# Text whose phrases are sorted together in one task, and keys held by a task.
BUCKET_BYTES = 2_000_000
HELD_KEYS = 2_000_000

# Parts in which a language's phrases are ranked before the best are put together.
RANK_PARTS = 64


def _phrases(batch: pa.RecordBatch, longest: int, limit: int) -> Iterator[tuple]:
    """For runs of whole rows: text bytes, word bounds, words by row, and per length the keys and first words of phrases."""
    langs = batch.column("lang").dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs.dictionary.to_pylist()]
    salt = np.array(salts, np.uint64)[langs.indices.to_numpy()]
    for first, end, data, rows in pieces(batch.column("text"), limit):
        words, begin, stop, row_words = hash_words(data, rows, _WORDS)
        counts = np.diff(row_words)
        row = np.repeat(np.arange(first, end), counts)
        # Words of one piece of text share this number.
        piece = np.cumsum(_BREAK[data], dtype=np.int64)[begin] + row if len(data) else row
        found = []
        for size in range(1, longest + 1):
            keys = window_hashes(words, size)
            starts = np.flatnonzero(piece[: len(keys)] == piece[size - 1 :]) if len(keys) else np.zeros(0, np.int64)
            found.append((mix(keys[starts] ^ salt[row[starts]]), starts))
        yield data, begin, stop, row, counts, found


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, most of them zeros that compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel().cumsum(dtype=np.uint64)


def frequent_filter(texts: DataFrame, longest: int, support: int, shards: int, filter_bits: int = FILTER_BITS) -> bytes:
    """Bitmap, by the first bits of their keys, of the phrases found ``support`` times or more.

    A shard is every ``shards``-th partition of the input. Keys are dealt by their
    first bits, so that every task finds all frequent phrases of its range.
    """
    local = -(-support // shards)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(max(int(np.ceil(np.log2(size / BUCKET_BYTES + 1))), 4), 20, filter_bits - 3)
    buckets, key_shift = 1 << bucket_bits, np.uint64(64 - KEY_BITS)

    def sorted_keys(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        # More repeats than the support say nothing new.
        new = np.ones(len(keys), bool)
        np.not_equal(keys[support:], keys[:-support], out=new[support:])
        keys = keys[new]
        cuts = np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) << np.uint64(KEY_BITS - bucket_bits))
        parts = [(b, _pack(part)) for b, part in enumerate(np.split(keys, cuts)) if len(part)]
        shard = TaskContext.get().partitionId() % shards
        columns = [pa.array([b for b, _ in parts], pa.int32()), pa.array([shard] * len(parts), pa.int32())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([p for _, p in parts], pa.binary())], ["bucket", "shard", "keys"])

    def collect_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for *_, found in _phrases(batch, longest, 1_000_000):
                held += [keys >> key_shift for keys, _ in found]
                count += sum(len(keys) for keys, _ in found)
                if count >= HELD_KEYS:
                    yield sorted_keys(held)
                    held, count = [], 0
        if count:
            yield sorted_keys(held)

    def mine(key: tuple, rows: pa.Table) -> pa.Table:
        bucket, bits = key[0].as_py(), np.zeros(1 << (filter_bits - bucket_bits), bool)
        mined, often = [], []
        for shard in rows["shard"].unique():
            parts = rows.filter(pa.compute.equal(rows["shard"], shard))["keys"]
            keys = np.sort(np.concatenate([_unpack(part.as_buffer()) for part in parts]))
            mined.append(keys)
            often.append(keys[local - 1 :][keys[local - 1 :] == keys[: len(keys) - local + 1]])
        found = distinct(np.concatenate(often))
        total = sum(np.searchsorted(keys, found, "right") - np.searchsorted(keys, found) for keys in mined)
        places = (found[total >= support] >> np.uint64(KEY_BITS - filter_bits)).astype(np.int64)
        bits[places - bucket * len(bits)] = True
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    mined = texts.mapInArrow(collect_keys, "bucket int, shard int, keys binary").groupBy("bucket").applyInArrow(mine, "bucket int, bits binary")
    bitmap = bytearray(1 << (filter_bits - 3))
    for bucket, bits in mined.collect():
        bitmap[bucket * len(bits) : (bucket + 1) * len(bits)] = bits
    return bytes(bitmap)


def count_phrases(texts: DataFrame, bitmap: bytes, longest: int) -> DataFrame:
    """Occurrences of every phrase in the bitmap: ``lang``, ``words``, ``phrase``, ``n``.

    Rows with 0 ``words`` hold the number of all words of a language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)
    shift = np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for data, begin, stop, row, counts, found in _phrases(batch, longest, 1_000_000):
                text = data.tobytes().lower()
                langs, phrases, totals = [], [], []
                for size, (keys, starts) in enumerate(found, 1):
                    place = (keys >> shift).astype(np.int64)
                    hit = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                    _, at, n = np.unique(keys[hit], return_index=True, return_counts=True)
                    first = starts[hit][at]
                    spans = zip(begin[first].tolist(), stop[first + size - 1].tolist(), strict=True)
                    phrases += [text[a:b] if size == 1 else b" ".join(text[a:b].split()) for a, b in spans]
                    langs += [names[i] for i in row[first].tolist()]
                    totals += n.tolist()
                if len(row):
                    start = row[0]
                    present = np.bincount(row - start)
                    for i in np.flatnonzero(present):
                        langs.append(names[start + i])
                        totals.append(int(present[i]))
                    phrases += [b""] * int(np.count_nonzero(present))
                columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counted.select("lang", words.alias("words"), "phrase", "n")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` without rounding, for counts below 10**15."""
    wide = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right)).cast("long")


def _lowest_cuts(candidates: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """Every candidate with the cut that scores lowest: ``a``, ``l``, ``r``, ``score``."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("words") - 1),
        lambda k: F.array(
            F.struct(k.alias("k"), F.lit(0).alias("side"), part(F.lit(1), k).alias("part")),
            F.struct(k.alias("k"), F.lit(1).alias("side"), part(k + 1, F.col("words") - k).alias("part")),
        ),
    )
    asked = candidates.select("lang", "phrase", F.col("n").alias("a"), F.inline(F.flatten(cuts)))
    parts = counts.where(F.col("words").between(1, longest - 1)).select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    found = asked.join(parts.hint("merge"), ["lang", "part"])
    sides = {f"{side}{k}": F.max(F.when((F.col("k") == k) & (F.col("side") == i), F.col("count"))) for k in range(1, longest) for i, side in enumerate("lr")}
    wide = found.groupBy("lang", "phrase", "a").agg(*[total.alias(name) for name, total in sides.items()])
    scored = [
        F.when(F.col(f"l{k}").isNotNull(), F.struct(cut_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        for k in range(1, longest)
    ]
    return wide.select("lang", "phrase", "a", F.array_min(F.array(*scored)).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(counts: DataFrame, longest: int) -> DataFrame:
    """For every phrase inside a longer frequent one, the count of the most frequent such."""
    words = F.split("phrase", " ")
    inner = [
        counts.where(F.col("words") == size).select("lang", F.array_join(F.slice(words, start, part), " ").alias("phrase"), "n")
        for size in range(3, longest + 1)
        for part in range(2, size)
        for start in range(1, size - part + 2)
    ]
    return reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_collocations(
    docs: DataFrame,
    longest: int = 3,
    support: int = 10,
    top: int = 2000,
    inside_percent: int = 50,
    shards: int = 4,
    text_col: str = "text",
    lang_col: str = "lang",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Each language's best phrases of 2 to ``longest`` words, found ``support`` times or more.

    A-Z are lower-cased. Texts are cut into pieces at ``.,;:!?`` and line breaks,
    and those into words at blanks and tabs; a phrase lies within one piece, and
    overlapping occurrences all count. Cutting a phrase in two gives the score
    ``floor(1000000 * a * a / (l * r))`` of its count and those of both parts.
    The cut that scores lowest counts, of equal ones the first. A phrase is left
    out if it lies inside a longer frequent one that has ``inside_percent`` of its
    count or more.

    Returns ``lang``, ``rank`` (from 1), ``phrase`` (words joined by one space),
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, by
    descending score, descending count and phrase. Null languages count as
    ``und``, null texts as empty. Every row counts, repeated ones too; an empty
    table gives no rows, and other columns are not read.
    """
    stage = Stage(docs, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    bitmap = frequent_filter(texts, longest, support, shards, filter_bits)
    counted = count_phrases(texts, bitmap, longest)
    counts = stage.keep(counted.where((F.col("words") == 0) | (F.col("n") >= support)))

    candidates = counts.where("words >= 2")
    if longest > 2:
        covered = F.coalesce(100 * F.col("longer") >= inside_percent * F.col("n"), F.lit(False))
        candidates = candidates.join(_inside_longer(counts, longest), ["lang", "phrase"], "left").where(~covered).drop("longer")
    scored = _lowest_cuts(candidates, counts, longest)
    # The best of a language are among the best of its parts, so no task ranks them all.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return dealt.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
