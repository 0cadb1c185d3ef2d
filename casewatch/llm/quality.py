"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics: lengths, shares of
character kinds and measures of repetition. Each class has a normal density
whose covariance is shrunk towards the pooled one and towards its own diagonal.
The score is the difference of the two log-densities, which needs one
triangular product for each class and text, passed through a logistic curve
fitted on labelled texts left out of the densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.labels import MAX_LABELS, fit_logistic, labelled_texts
from casewatch.llm.words import SPACED_WORDS, array_slices, hash_words, text_data

TO_POOLED = 0.1
TO_DIAGONAL = 0.1

_byte = np.arange(256)
_KINDS = [
    (_byte >= 0x61) & (_byte <= 0x7A),  # small letters
    (_byte >= 0x41) & (_byte <= 0x5A),  # capitals
    (_byte >= 0x30) & (_byte <= 0x39),  # digits
    np.isin(_byte, list(b".,")),
    np.isin(_byte, list(b"!?")),
    np.isin(_byte, list(b"\"'():;-")),
    np.isin(_byte, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    np.isin(_byte, list(b" \t")),
    np.isin(_byte, list(b"\r\n")),
    _byte >= 0x80,
]
_KINDS = np.stack(_KINDS, axis=1).astype(float)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; an empty text has zero counts."""
    data, ends = text_data(texts)
    size = np.maximum(np.diff(ends), 1)
    bytes_seen = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(ends[:-1], ends[1:], strict=True)])
    shares = bytes_seen @ _KINDS / size[:, None]
    words = hash_words(texts, SPACED_WORDS)
    count = np.diff(words.bounds)
    some = np.maximum(count, 1)
    different, twice = np.zeros(len(count)), np.zeros(len(count))
    for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        own = words.hashes[a:b]
        different[row] = len(np.unique(own))
        twice[row] = np.count_nonzero(own[1:] == own[:-1])
    return np.column_stack([
        np.log1p(count), np.log1p(size / some), different / some, np.log(0.01 + twice / some), np.log(0.003 + shares)
    ])


@dataclass(frozen=True)
class Density:
    """A normal density with the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def fit(cls, rows: np.ndarray, pooled: np.ndarray) -> Density:
        own = np.cov(rows, rowvar=False) if len(rows) > 1 else pooled
        mixed = (1 - TO_POOLED) * own + TO_POOLED * pooled
        mixed = (1 - TO_DIAGONAL) * mixed + TO_DIAGONAL * np.diag(np.diag(mixed)) + 1e-6 * np.eye(len(mixed))
        factor = np.linalg.cholesky(mixed)
        return cls(rows.mean(axis=0), np.linalg.inv(factor), float(-np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Up to a constant that all densities share."""
        return self.log_scale - 0.5 * (((rows - self.mean) @ self.inverse_factor.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1; higher means that label 1 is likelier."""

    good: Density | None
    bad: Density | None
    curve: np.ndarray  # intercept and slope

    @classmethod
    def fit(cls, statistics: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Every fifth row of a class is kept for the curve; of fewer than ten rows, all serve both.

        A class needs two rows. Without them every score is the same.
        """
        smallest = min((labels == 1).sum(), (labels == 0).sum())
        if smallest < 2:
            share = (labels.sum() + 1) / (len(labels) + 2)
            return cls(None, None, np.array([np.log(share / (1 - share)), 0.0]))
        rest = np.zeros(len(labels), bool)
        for label in (0, 1):
            rest[np.flatnonzero(labels == label)[::5]] = True
        fitted = ~rest if smallest >= 10 else np.ones(len(labels), bool)
        rest = rest if smallest >= 10 else fitted
        rows, own = statistics[fitted], labels[fitted]
        centred = np.concatenate([rows[own == k] - rows[own == k].mean(axis=0) for k in (0, 1)])
        pooled = centred.T @ centred / len(centred)
        good, bad = (Density.fit(rows[own == k], pooled) for k in (1, 0))
        model = cls(good, bad, np.zeros(2))
        return cls(good, bad, fit_logistic(model.difference(statistics[rest]), labels[rest]))

    def difference(self, statistics: np.ndarray) -> np.ndarray:
        gap = self.good.log_density(statistics) - self.bad.log_density(statistics)
        return np.sign(gap) * np.log1p(np.abs(gap))

    def score(self, texts: pa.Array) -> np.ndarray:
        x = self.difference(text_statistics(texts)) if self.good else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * x, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int = MAX_LABELS) -> QualityModel:
    """Learn from a bounded sample of labelled texts; see `labelled_texts`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, row in _parts(batch):
                values = pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))
                yield pa.record_batch({
                    "doc_id": row.column("doc_id"), "label": row.column("label"), "statistics": values
                })

    sample = labelled_texts(docs, labels, label, learn, limit)
    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(measure, f"doc_id {kind}, label int, statistics array<double>").collect()
    rows.sort(key=lambda r: (str(r.doc_id), r.label))
    statistics = np.array([r.statistics for r in rows]) if rows else np.empty((0, 1))
    return QualityModel.fit(statistics, np.array([r.label for r in rows], float))


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    row = 0
    for texts in array_slices(batch.column("text")):
        yield texts, batch.slice(row, len(texts))
        row += len(texts)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score of a text; null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(part) for part in array_slices(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(F.coalesce(text.cast("string"), F.lit("")))
