"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics (length, word shapes,
symbols, repetition).  The two classes have a mean and a covariance each,
shrunk towards their common covariance and its diagonal; a text's score is
the probability of the good class under the two Gaussian densities, from
Mahalanobis distances through Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.llm.repetition import SYMBOLS, repeated
from intstats.llm.text import batch_of, find_words, in_tasks, mixed, span_hashes, text_slices, window_hashes

STATISTICS = (
    "words", "word_length", "word_length_spread", "long_words", "words_a_line", "symbols", "capitals", "digits",
    "stops", "exclamations", "bars", "new_words", "repeated_pairs", "repeated_phrases",
)


def _set(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


CAPITALS, DIGITS, STOPS = _set(bytes(range(65, 91))), _set(b"0123456789"), _set(b".,;:?")


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, on scales near normal; defined for empty texts too."""
    rows = len(bounds) - 1
    words = find_words(data, bounds)
    n = np.maximum(words.per_row, 1)
    per_text = lambda weights: np.bincount(words.row, weights, rows)

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return np.log((total[bounds[1:]] - total[bounds[:-1]] + 0.5) / (np.diff(bounds) + 50))

    length = words.end - words.start
    mean = per_text(length) / n
    spread = np.sqrt(np.maximum(per_text(length.astype(float) ** 2) / n - mean**2, 0))
    hashes = span_hashes(data, words.start, words.end)
    salt = mixed(words.row.astype(np.uint64) + np.uint64(1))

    def said_before(k: int) -> np.ndarray:
        whole = np.flatnonzero(words.row[: max(0, len(hashes) - k + 1)] == words.row[k - 1 :])
        _, again = repeated(mixed(window_hashes(hashes, k)[whole] + salt[whole]))
        return np.log((np.bincount(words.row[whole[again]], minlength=rows) + 0.5) / (n + 20))

    lines = np.concatenate([[0], np.cumsum(data == 10)])
    return np.column_stack([
        np.log1p(words.per_row),
        np.log1p(mean),
        np.log1p(spread),
        np.log((per_text(length > 12) + 0.5) / (n + 20)),
        np.log(n / (lines[bounds[1:]] - lines[bounds[:-1]] + 1)),
        share(SYMBOLS[data]), share(CAPITALS[data]), share(DIGITS[data]), share(STOPS[data]),
        share(data == 33), share(data == 124),
        said_before(1), said_before(2), said_before(4),
    ])


def statistics_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and ``STATISTICS`` of every document; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            yield batch_of(doc_id=rows.column(0), **dict(zip(STATISTICS, text_statistics(data, bounds).T.copy(), strict=True)))

    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = columns.schema[0].dataType.simpleString()
    return in_tasks(columns, measure, f"doc_id {kind}, " + ", ".join(f"{x} double" for x in STATISTICS))


class QualityModel(NamedTuple):
    """For classes 0 and 1: mean, inverse Cholesky factor of the covariance, and the constant of the log density."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: np.ndarray


def learn_quality(labelled: DataFrame, own: float = 0.7, diagonal: float = 0.05) -> QualityModel:
    """Fit the classes to rows of ``STATISTICS`` with a ``label`` of 0 or 1; other labels are not used.

    ``own`` is the weight of a class's own covariance against the common
    one, ``diagonal`` that of the common variances on the diagonal.  One
    aggregation over all labelled rows; a class without rows has the common
    mean, so scores are defined even without labels.
    """
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    product = lambda i, j: F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}")
    sums = labelled.where("label IN (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(x).alias(x) for x in STATISTICS], *[product(i, j) for i, j in pairs]
    )
    n, total, square = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for row in sums.collect():
        c = int(row["label"])
        n[c], total[c] = row["n"], [row[x] for x in STATISTICS]
        for i, j in pairs:
            square[c, i, j] = square[c, j, i] = row[f"p{i}_{j}"]
    everything = max(n.sum(), 1)
    centre = total.sum(axis=0) / everything
    mean = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centre)
    scatter = [square[c] - n[c] * np.outer(mean[c], mean[c]) for c in (0, 1)]
    common = sum(scatter) / everything
    spread = np.diag(np.diag(common) + 1e-3)
    whiten, constant = np.zeros((2, k, k)), np.zeros(2)
    for c in (0, 1):
        trust = own * n[c] / (n[c] + 5 * k)
        covariance = trust * scatter[c] / max(n[c], 1) + (1 - trust) * common
        factor = np.linalg.cholesky((1 - diagonal) * covariance + diagonal * spread)
        whiten[c] = np.linalg.inv(factor)
        constant[c] = np.log((n[c] + 1) / (everything + 2)) - np.log(np.diag(factor)).sum()
    return QualityModel(mean, whiten, constant)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (probability of label 1) for rows of ``STATISTICS``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = np.column_stack([rows.column(name).to_numpy() for name in STATISTICS])
            density = [model.constant[c] - 0.5 * (((x - model.mean[c]) @ model.whiten[c].T) ** 2).sum(axis=1) for c in (0, 1)]
            yield batch_of(doc_id=rows.column("doc_id"), score=1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500))))

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return in_tasks(statistics.select("doc_id", *STATISTICS), score, f"doc_id {kind}, score double")
