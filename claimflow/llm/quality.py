"""Quality scores from how well dictionaries of good and bad text compress a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.labelled import fit_logistic, in_fold, labelled_texts

DICTIONARY_BYTES = 110 * 1024
PIECE_BYTES = 1000


def build_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary from every piece of every text."""
    encoded = [text.encode() for text in texts]
    pieces = [data[i : i + PIECE_BYTES] for data in encoded for i in range(0, len(data), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use the text itself
        return b"".join(pieces)[-size:]


class CompressionModel:
    """Two dictionaries and the logistic weights that calibrate the size difference."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray | None = None, piece: int = 500, level: int = 3):
        self.good, self.bad, self.weights, self.piece, self.level = good, bad, weights, piece, level
        self._open: list | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": None}

    def sizes(self, data: bytes) -> tuple[int, int]:
        """Bytes that the text takes with either dictionary, compressed piece by piece."""
        if self._open is None:
            make = lambda d: zstandard.ZstdCompressor(level=self.level, dict_data=zstandard.ZstdCompressionDict(d) if d else None, write_content_size=False)
            self._open = [make(self.good), make(self.bad)]
        total = [0, 0]
        for start in range(0, len(data), self.piece):
            part = data[start : start + self.piece]
            for i, c in enumerate(self._open):
                total[i] += len(c.compress(part))
        return total[0], total[1]

    def difference(self, text: str) -> float:
        """Bytes that the good dictionary saves over the bad one, per 100 bytes of text."""
        data = text.encode()
        good, bad = self.sizes(data)
        return 100 * (bad - good) / max(len(data), 1)

    def score(self, text: str) -> float:
        value = float(self.weights[0] * self.difference(text) + self.weights[1])
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def fit(texts: list[str], y: np.ndarray) -> CompressionModel:
    """Dictionaries from one half of the labelled texts, calibration on the other half."""
    half = np.arange(len(y)) % 2 == 0
    pick = lambda label: [t for t, use in zip(texts, half & (y == label), strict=True) if use]
    model = CompressionModel(build_dictionary(pick(1)), build_dictionary(pick(0)))
    rest = ~half
    if len(np.unique(y[rest])) < 2:
        share = (y.sum() + 0.01) / (len(y) + 0.02)
        model.weights = np.array([0, np.log(share / (1 - share))])
    else:
        model.weights = fit_logistic(np.array([model.difference(t) for t, use in zip(texts, rest, strict=True) if use]), y[rest])
    return model


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    fold: int = 0,
    sample_rows: int = 8000,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "quality",
) -> DataFrame:
    """Probability that each text is good, as ``labels`` marks good texts.

    A score depends only on how much smaller the text gets with the dictionary of
    good text than with that of bad text, as a share of its length. Dictionaries
    and calibration come from the whole texts of at most ``sample_rows`` labelled
    rows outside the held-out fold and are broadcast (220 kB at every input size);
    one scan compresses every whole text. Only the text enters a score. Returns one
    row per input row: the id, ``held_out``, ``score`` and ``predicted``.

    Null and empty texts have no size difference and get the score of that.
    Equal texts get equal scores. Rows without an id are scored and not held
    out. With labels of one class only, all scores are that class's share.
    """
    model = fit(*labelled_texts(docs, labels, label, in_fold(id_col, folds, fold), sample_rows, id_col, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(score, f"id {id_type}, score double")
    return scored.select(
        F.col("id").alias(id_col), in_fold("id", folds, fold).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
