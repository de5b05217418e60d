"""Labelled sample rows for the text classifiers, and plain logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row's id falls in the held-out fold: crc32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int, id_col: str, text_col: str) -> tuple[list[str], np.ndarray]:
    """At most ``rows`` texts with their 0/1 labels, none from the held-out fold.

    The ids are chosen by a hash from the labels alone, so only their texts
    are read from the documents. Null labels and ids are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out)
    chosen = known.select(id_col, label).dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    wanted = {r[0]: r[1] for r in chosen.collect()}
    found = docs.where(F.col(id_col).isin(list(wanted))).select(id_col, F.col(text_col).cast("string"))
    texts = {r[0]: r[1] or "" for r in found.collect()}
    ids = sorted(texts)
    return [texts[i] for i in ids], np.array([wanted[i] for i in ids], np.int64)


def fit_logistic(features: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a few dense features, the bias last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= np.clip(step, -5, 5)
    return w
