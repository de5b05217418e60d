"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm import words
from claimflow.llm.labelled import in_fold, labelled_texts

GRAMS = (5, 7)


def char_grams(text: str) -> np.ndarray:
    """32-bit hashes of the text's n-grams of code points, A-Z in lower case, with a blank at both ends."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
    out = []
    for n in GRAMS:
        count = max(0, len(codes) - n + 1)
        value = codes[:count].copy()
        for k in range(1, n):
            value *= np.uint32(0x01000193)
            value += codes[k : k + count]
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D + 2 * n)
        value ^= value >> np.uint32(16)
        out.append(value)
    return np.concatenate(out)


@dataclass
class RatioModel:
    """Linear model on present n-grams; each counts by its log ratio between the classes.

    grams: sorted hashes of the n-grams that count, each with its ratio and weight.
    """

    grams: np.ndarray
    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def __post_init__(self):
        self.starts = np.zeros(1 << 22, bool)  # sorts out most other n-grams before the search
        self.starts[self.grams >> np.uint32(10)] = True

    def places(self, grams: np.ndarray) -> np.ndarray:
        """Where the model's n-grams among ``grams`` stand in its table, each once."""
        grams = words.distinct(grams[self.starts[grams >> np.uint32(10)]])
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return at[self.grams[at] == grams]

    def score(self, text: str) -> float:
        at = self.places(char_grams(text))
        ratio = self.ratio[at]
        size = np.sqrt(np.dot(ratio, ratio)) + 1e-6
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weight[at], ratio) / size + self.bias, -30, 30))))


def log_ratios(grams: list[np.ndarray], y: np.ndarray, least_docs: int, least_ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams that tell the classes apart, and their log-count ratios.

    ``grams`` holds each text's distinct n-grams in order. They are counted in
    16 ranges of hashes, so that few are copied at a time.
    """
    positive = int(y.sum())
    edges = np.arange(1, 16, dtype=np.uint32) << np.uint32(28)
    cuts = [[0, *np.searchsorted(g, edges), len(g)] for g in grams]
    kept, ratios = [], []
    for part in range(16):
        pick = lambda label, part=part: [g[c[part] : c[part + 1]] for g, c, own in zip(grams, cuts, y, strict=True) if own == label]
        toxic = np.sort(np.concatenate(pick(1)))
        found, count = np.unique(np.concatenate([toxic, *pick(0)]), return_counts=True)
        found, count = found[count >= least_docs], count[count >= least_docs]
        with_toxic = np.searchsorted(toxic, found, "right") - np.searchsorted(toxic, found)
        ratio = np.log((with_toxic + 1) / (positive + 1)) - np.log((count - with_toxic + 1) / (len(y) - positive + 1))
        kept.append(found[np.abs(ratio) >= least_ratio])
        ratios.append(ratio[np.abs(ratio) >= least_ratio])
    return np.concatenate(kept), np.concatenate(ratios)


def fit(texts: list[str], y: np.ndarray, least_docs: int = 3, least_ratio: float = 1.5, steps: int = 80) -> RatioModel:
    """Fit on labelled texts; without both classes every score is the share of label 1."""
    positive = int(y.sum())
    if positive in (0, len(y)):
        share = (positive + 0.01) / (len(y) + 0.1)
        return RatioModel(np.zeros(0, np.uint32), np.zeros(0), np.zeros(0), float(np.log(share / (1 - share))))
    grams = [words.distinct(char_grams(t)) for t in texts]
    known, ratio = log_ratios(grams, y, least_docs, least_ratio)
    model = RatioModel(known, ratio, np.zeros(len(known)), 0.0)
    places = [model.places(g) for g in grams]
    doc, at = np.repeat(np.arange(len(y)), [len(p) for p in places]), np.concatenate(places)
    value = ratio[at]
    value /= (np.sqrt(np.bincount(doc, value**2, len(y))) + 1e-6)[doc]
    w, slope, b = model.weight, np.full(len(known), 1e-9), 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(np.bincount(doc, w[at] * value, len(y)) + b))) - y
        grad = np.bincount(at, error[doc] * value, len(known)) + 1e-3 * w
        slope += grad**2
        w -= grad / np.sqrt(slope)
        b -= 8 * error.mean()
    model.bias = float(b)
    return model


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 4,
    fold: int = 2,
    sample_rows: int = 6000,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """Probability that each text is toxic, as ``labels`` marks toxic texts.

    The model is fitted on at most ``sample_rows`` labelled rows outside the
    held-out fold, then broadcast (4 MB and 20 bytes for each n-gram that counts),
    and scores every whole text in one scan. Only the text enters a score. Returns one row per
    input row: the id, ``held_out``, ``score`` and ``predicted``.

    Null and empty texts get the score of a text without known n-grams. Equal
    texts get equal scores. Rows without an id are scored and not held out.
    With no labels, or labels of one class, all scores are that class's share.
    """
    shared = _fitted(docs, labels, in_fold(id_col, folds, fold), sample_rows, id_col, text_col, label)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(score, f"id {id_type}, score double")
    return scored.select(
        F.col("id").alias(id_col), in_fold("id", folds, fold).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def _fitted(docs: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int, id_col: str, text_col: str, label: str):
    model = fit(*labelled_texts(docs, labels, label, held_out, sample_rows, id_col, text_col))
    return docs.sparkSession.sparkContext.broadcast(model)


def remove_toxic(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more.

    The model is that of :func:`score_toxicity`, learned from all labels. Rows
    are filtered in the scan that scores them; their columns stay as they are.
    """
    shared = _fitted(docs, labels, F.lit(False), sample_rows, id_col, text_col, label)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([shared.value.score(t.as_py() or "") < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
