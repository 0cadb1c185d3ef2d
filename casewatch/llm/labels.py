"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a classifier learns from at most.
MAX_LABELS = 20_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                   limit: int = MAX_LABELS) -> DataFrame:
    """Up to `limit` texts with their label, drawn by a hash of the doc_id.

    `learn` is a condition on `doc_id`. Rows without a label and labels without a
    document are left out. Returns `doc_id`, `text` and `label`.
    """
    drawn = (
        labels.select("doc_id", F.col(label).cast("int").alias("label")).where(learn & F.col("label").isNotNull())
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    )
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id")
    return rows.select("doc_id", "text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by damped Newton steps.

    The targets are drawn in a little from 0 and 1 by the number of rows of each
    class, so classes that do not overlap still give a finite slope.
    """
    design = np.column_stack([np.ones(len(x)), x])
    ones, zeros = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))

    def loss(weights: np.ndarray) -> float:
        z = design @ weights
        return float((np.logaddexp(0, z) - target * z).sum() + ridge * weights @ weights / 2)

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - target) + ridge * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
