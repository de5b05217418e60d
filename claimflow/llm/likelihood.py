"""Scoring documents by masked pseudo-likelihood with a small two-sided network.

Every word of a document is predicted from the words on both its sides; the
summed log-probabilities score the document. The network is trained in numpy
on words of every document: each partition starts from the same weights and
Spark averages what the partitions learn.

The vocabulary grows with the corpus. A word is predicted in two steps, first
its class by a softmax, then its place in the class by the turns of a Huffman
tree, so that time grows with the logarithm of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import words

#: Ids below this: 0 stands beyond a text's ends, 1 to 15 for rare words by length.
RARE = 16
CLASSES = 32
#: Rows of weights that are sent together.
BLOCK = 128


def huffman(counts: np.ndarray, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Join the rarest words, then the rarest groups, until ``classes`` groups are left.

    Returns for every word, then for every joint, twice the number of the joint
    above it plus its side, or -1 less its class if there is none; and how many
    joints are above each word.
    """
    size = len(counts)
    joints = max(0, size - classes)
    order = np.argsort(counts, kind="stable")
    weight, above = counts[order].tolist(), [-1] * (size + joints)
    word, joint = 0, size
    for k in range(joints):
        total = 0
        for side in (0, 1):
            if word < size and (joint == len(weight) or weight[word] <= weight[joint]):
                least, word = word, word + 1
            else:
                least, joint = joint, joint + 1
            above[least] = 2 * k + side
            total += weight[least]
        weight.append(total)
    depth, tops = [0] * (size + joints), 0
    for k in range(size + joints - 1, -1, -1):
        if above[k] < 0:
            above[k], tops = -1 - tops, tops + 1
        else:
            depth[k] = depth[size + above[k] // 2] + 1
    up, deep = np.array(above, np.int32), np.zeros(size, np.uint8)
    deep[order] = depth[:size]
    up[order] = up[:size].copy()
    return up, deep


def summed(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, the sum of each one's rows of ``values``, and how many rows it has."""
    order = np.argsort(ids)
    ids = ids[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(ids)), bool), ids[1:] != ids[:-1]]))
    return ids[first], np.add.reduceat(values.take(order, axis=0), first, axis=0) if len(ids) else values, np.diff(first, append=len(ids))


@dataclass
class WindowNet:
    """Predicts a word from ``side`` words on each side.

    vocabulary: sorted hashes of the words with ids of their own. kinds: how
    many different rare words share each id below ``RARE``. up, depth: the tree
    of :func:`huffman`. weights: one row for each input of the hidden layer,
    then for each class, joint of the tree and word.
    """

    vocabulary: np.ndarray
    kinds: np.ndarray
    up: np.ndarray
    depth: np.ndarray
    weights: np.ndarray
    side: int

    def __post_init__(self):
        inputs, size = 2 * self.side * self.weights.shape[1], len(self.depth)
        self.starts = np.cumsum([inputs, min(CLASSES, size), len(self.up) - size])
        self.layer, self.classes, self.joints, self.words = np.split(self.weights, self.starts)

    def __reduce__(self):  # else the parts of the weights would be sent besides the weights
        return WindowNet, (self.vocabulary, self.kinds, self.up, self.depth, self.weights, self.side)

    def ids(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        rare = np.minimum(lengths, RARE - 1)
        if not len(self.vocabulary):
            return rare
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + RARE, rare)

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of the words around, and the hidden layer, whose first unit is always 1."""
        near = self.words.take(around, axis=0).reshape(len(around), -1)
        h = np.tanh(near @ self.layer)
        h[:, 0] = 1
        return near, h

    def turns(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class of each word and where its turns begin; then the joint of every turn and its side, 1 or -1."""
        first = np.concatenate([[0], np.cumsum(self.depth.take(target), dtype=np.int64)])
        at, now = first[:-1], self.up.take(target)
        turns, group, rows = np.empty(first[-1], np.int32), np.empty(len(target), np.int32), np.arange(len(target))
        while len(now):
            top = now < 0
            group[rows[top]] = -1 - now[top]
            inner = np.flatnonzero(~top)
            at, now, rows = at.take(inner), now.take(inner), rows.take(inner)
            turns[at] = now
            at, now = at + 1, self.up.take(len(self.depth) + (now >> 1))
        return group, first, turns >> 1, (1 - 2 * (turns & 1)).astype(np.float32)

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target word given the words around it."""
        out = np.empty(len(target))
        group, first, joint, side = self.turns(target)
        for start in range(0, len(target), 1024):  # few enough rows for the processor's cache
            part = slice(start, start + 1024)
            _, h = self.hidden(around[part])
            cut = first[start : start + 1025]
            turn = slice(cut[0], cut[-1])
            row = np.repeat(np.arange(len(h)), np.diff(cut))
            logits = h @ self.classes.T
            own = logits[np.arange(len(logits)), group[part]]
            top = logits.max(axis=1)
            np.exp(logits - top[:, None], out=logits)
            agree = np.einsum("ij,ij->i", h.take(row, axis=0), self.joints.take(joint[turn], axis=0)) * side[turn]
            missed = np.log(1 + np.exp(-np.clip(agree, -60, 60)))
            out[part] = own - top - np.log(logits.sum(axis=1)) - np.bincount(row, missed, len(h))
        return out - np.log(self.kinds).take(np.minimum(target, RARE))


def contexts(net: WindowNet, data: np.ndarray, rows: np.ndarray, pick: slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the picked words of several texts: the ids around each and its own id; then each text's first word."""
    side = net.side
    hashes, begin, end, first = words.hash_words(data, rows, words.ALPHANUMERIC)
    ids = net.ids(hashes, end - begin)
    place = np.arange(len(ids))[pick]
    low, high = (np.repeat(edge, np.diff(first))[pick] for edge in (first[:-1], first[1:]))
    padded = np.concatenate([np.zeros(side, ids.dtype), ids, np.zeros(side, ids.dtype)])
    around = np.empty((len(place), 2 * side), ids.dtype)
    for column, step in enumerate([*range(-side, 0), *range(1, side + 1)]):
        inside = place + step >= low if step < 0 else place + step < high
        around[:, column] = padded[place + step + side] * inside
    return around, ids[pick], first


class Trainer:
    """Adaptive gradient steps on a copy of a network, on the rows of weights that a word needs."""

    def __init__(self, net: WindowNet, rate: float):
        self.net = WindowNet(net.vocabulary, net.kinds, net.up, net.depth, net.weights.copy(), net.side)
        self.rate = rate
        self.squares, self.seen = np.zeros((2, len(net.weights)), np.float32)

    def step(self, ids: np.ndarray, grad: np.ndarray, seen: np.ndarray | int) -> None:
        squares = self.squares.take(ids) + np.einsum("ij,ij->i", grad, grad) / grad.shape[1]
        self.squares[ids] = squares
        self.seen[ids] += seen
        self.net.weights[ids] = self.net.weights.take(ids, axis=0) - grad * (self.rate / np.sqrt(squares + 1e-6))[:, None]

    def train(self, around: np.ndarray, target: np.ndarray, batch: int = 1024) -> None:
        """One pass over the target words."""
        net = self.net
        _, classes, joints = net.starts
        group, first, joint, side = net.turns(target)
        for start in range(0, len(target), batch):
            ids = around[start : start + batch]
            near, h = net.hidden(ids)
            cut = first[start : start + batch + 1]
            turn = slice(cut[0], cut[-1])
            p = h @ net.classes.T
            p -= p.max(axis=1, keepdims=True)
            np.exp(p, out=p)
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(p)), group[start : start + batch]] -= 1
            back = p @ net.classes
            inner, ways = h.repeat(np.diff(cut), axis=0), net.joints.take(joint[turn], axis=0)
            miss = (-side[turn] / (1 + np.exp(np.clip(np.einsum("ij,ij->i", inner, ways) * side[turn], -60, 60))))[:, None]
            deep = np.flatnonzero(np.diff(cut))
            if len(deep):
                back[deep] += np.add.reduceat(ways * miss, cut[deep] - cut[0], axis=0)
            back *= 1 - h * h
            found, grad, seen = summed(joint[turn], inner * miss)
            word, word_grad, word_seen = summed(ids.ravel(), (back @ net.layer.T).reshape(ids.size, -1))
            dense = np.concatenate([near.T @ back, p.T @ h])
            self.step(np.arange(classes), dense, len(ids))
            self.step(found + classes, grad, seen)
            self.step(word + joints, word_grad, word_seen)

    def learned(self, before: np.ndarray) -> pa.RecordBatch:
        """What changed, in blocks of rows: the rows' numbers, on how many words each was trained, and its change."""
        ids = np.flatnonzero(self.seen).astype(np.int32)
        return packed(ids, self.seen[ids], (self.net.weights[ids] - before[ids]).astype(np.float16))


def packed(ids: np.ndarray, seen: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    first = np.flatnonzero(np.diff(ids // BLOCK, prepend=-1))
    cuts = list(zip(first, np.append(first, len(ids))[1:], strict=True))
    parts = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (ids, seen, change)]
    return pa.RecordBatch.from_arrays([pa.array(ids[first] // BLOCK, pa.int32()), *parts], ["block", "ids", "seen", "change"])


def unpacked(batch: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, seen, change = (np.frombuffer(bytearray().join(batch.column(k).to_pylist()), kind) for k, kind in ((1, np.int32), (2, np.float32), (3, np.float16)))
    return ids, seen, change.reshape(-1, width).astype(np.float32)


_LEARNED = "block int, ids binary, seen binary, change binary"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, rows in words.pieces(batch.column(0), 8 * words.PIECE_BYTES):
            hashes, begin, end, _ = words.hash_words(data, rows, words.ALPHANUMERIC)
            found, first, count = np.unique(hashes, return_index=True, return_counts=True)
            length = np.minimum(end - begin, RARE - 1)[first]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(length, pa.int64()), pa.array(count, pa.int64())], ["word", "length", "n"])


def fit(texts: DataFrame, least_count: int = 5, width: int = 16, side: int = 2, rounds: int = 2, every: int = 2, rate: float = 0.1) -> WindowNet:
    """Train on one-column ``texts``: in each round, on every ``every``-th word of all of them.

    The rounds start at different words; two rounds over every second word, the
    default, predict each word of the corpus once.

    Words are counted over the whole corpus. Those found ``least_count`` times
    or more get ids of their own; rarer ones are predicted by their length, and
    all rare words of a length are equally likely. After a round, Spark averages
    each row of weights over the partitions that trained it, by how often they
    did. The driver and each worker hold about 150 bytes for each word with an id.
    """
    spark = texts.sparkSession
    counts = texts.mapInArrow(_count_words, "word long, length long, n long").groupBy("word").agg(F.max("length").alias("length"), F.sum("n").alias("n"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, kinds = np.zeros((2, RARE), np.int64)
        for batch in batches:
            word, length, n = (c.to_numpy() for c in batch.columns)
            few = n < least_count
            rare += np.bincount(length[few], n[few], RARE).astype(np.int64)
            kinds += np.bincount(length[few], minlength=RARE)
            yield pa.RecordBatch.from_arrays([pa.array(x[~few]) for x in (word, np.zeros_like(n), n)], ["word", "kinds", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(RARE), kinds, rare)], ["word", "kinds", "n"])

    # a row with a number of kinds, or without any occurrence, is about rare words
    word, kinds, n = (c.to_numpy() for c in counts.mapInArrow(split, "word long, kinds long, n long").toArrow().columns)
    own = (kinds == 0) & (n > 0)
    order = np.argsort(word[own].view(np.uint64))
    rare = lambda values: np.bincount(word[~own], values[~own], RARE).astype(np.int64)
    up, depth = huffman(np.concatenate([rare(n), n[own][order]]))
    rng, inputs, size = np.random.default_rng(3), 2 * side * width, len(depth)
    weights = rng.normal(0, 0.1, (inputs + min(CLASSES, size) + len(up), width)).astype(np.float32)
    weights[:inputs] *= 3
    weights[inputs:-size] = 0
    net = WindowNet(word[own][order].view(np.uint64), np.append(np.maximum(rare(kinds), 1), 1), up, depth, weights, side)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(net)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own = Trainer(shared.value, rate)
            for batch in batches:
                for _, _, data, rows in words.pieces(batch.column(0)):
                    around, ids, _ = contexts(own.net, data, rows, slice(turn * every // rounds, None, every))
                    own.train(around, ids)
            yield own.learned(shared.value.weights)

        def average(batches: Iterator[pa.RecordBatch], rows: int = len(weights)) -> Iterator[pa.RecordBatch]:
            total, trained = np.zeros((rows, width), np.float32), np.zeros(rows, np.float32)
            for batch in batches:
                ids, seen, change = unpacked(batch, width)
                found, both, _ = summed(ids, np.column_stack([change * seen[:, None], seen]))
                total[found] += both[:, :-1]
                trained[found] += both[:, -1]
            ids = np.flatnonzero(trained).astype(np.int32)
            yield packed(ids, trained[ids], (total[ids] / trained[ids, None]).astype(np.float16))

        ids, _, change = unpacked(texts.mapInArrow(learn, _LEARNED).repartition("block").mapInArrow(average, _LEARNED).toArrow(), width)
        shared.destroy()
        weights = net.weights.copy()
        weights[ids] += change
        net = WindowNet(net.vocabulary, net.kinds, net.up, net.depth, weights, side)
    return net


def score_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **params) -> DataFrame:
    """Pseudo-likelihood of every whole text under a network trained on all of them.

    Returns one row per input row: the id, ``n_words``, ``log_likelihood`` (sum
    over all words, in nats) and ``per_word`` (its mean). Takes the parameters
    of :func:`fit`. Words are runs of ASCII letters (any case), digits and
    non-ASCII characters.

    Null texts and texts without words have 0 words, a sum of 0 and a null
    mean. Repeated rows are scored alike, rows without an id like any other.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(fit(texts, **params))
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = [], []
            for _, _, data, rows in words.pieces(batch.column(1)):
                around, ids, first = contexts(shared.value, data, rows)
                total = np.concatenate([[0.0], np.cumsum(shared.value.log_probabilities(around, ids))])
                counts.append(np.diff(first))
                sums.append(np.diff(total[first]))
            join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(join(counts, np.int64)), pa.array(join(sums, np.float64))], ["id", "n_words", "log_likelihood"])

    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(score, f"id {id_type}, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumn("per_word", mean).withColumnRenamed("id", id_col)
