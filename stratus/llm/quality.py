"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of whole texts. Its covariance is shrunk
towards the pooled one and towards its diagonal, factored once by Cholesky, and a document's score
is the logistic of the difference of the two log densities (Mahalanobis distances) and priors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_bytes", "log_words", "word_length", "distinct_words", "repeated_lines", "line_length",
    "upper", "digits", "stops", "marks", "symbols", "white_space", "wide", "doubled_words",
)

_CLASSES = np.zeros((256, 7))
for _k, _members in enumerate((
    range(65, 91), range(48, 58), b".,;:", b"!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\n\r\x0b\x0c", range(128, 256),
)):
    _CLASSES[list(_members), _k] = 1


def statistics(text: str | None) -> list[float]:
    """Statistics of one whole text, transformed to be nearer to Gaussian; finite for any text."""
    data = (text or "").encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(1, len(data))
    words = data.lower().split()
    lines = [x for x in data.split(b"\n") if x]
    distinct = set(words)
    doubled = sum(map(eq, words, words[1:]))
    root = np.sqrt(shares)
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(data) / max(1, len(words))),
        np.log((1 + len(distinct)) / (1 + len(words))), np.sqrt(1 - len(set(lines)) / max(1, len(lines))),
        np.log1p(len(data) / max(1, len(lines))), *root, np.sqrt(doubled / max(1, len(words))),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean, and the inverse Cholesky factor of the covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = []
        for prior, mean, whitener in zip(self.log_priors, self.means, self.whiteners, strict=True):
            z = (x - mean) @ whitener.T
            density.append(prior + np.log(np.diag(whitener)).sum() - 0.5 * np.einsum("ij,ij->i", z, z))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the array column ``statistics`` computed from each whole ``text``."""

    @F.pandas_udf("array<double>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.withColumn("statistics", measure("text"))


def fit(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-3) -> Discriminant:
    """Learn from ``statistics`` and ``quality`` (0 or 1; other values teach nothing).

    Counts, means and second moments of every labelled row are summed per class in Spark; only
    these fixed-size sums reach the driver. A class without rows takes the pooled moments, and
    with no labelled row at all every score is one half.
    """
    d = len(STATISTICS)
    moments = [F.sum(F.col("statistics")[i]) for i in range(d)]
    squares = [F.sum(F.col("statistics")[i] * F.col("statistics")[j]) for i in range(d) for j in range(i, d)]
    rows = {r[0]: r for r in labelled.where("quality in (0, 1)").groupBy("quality").agg(F.count("*"), F.array(*moments), F.array(*squares)).collect()}
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    upper = np.triu_indices(d)
    for k, r in rows.items():
        counts[k], sums[k] = r[1], r[2]
        products[k][upper] = r[3]
        products[k] = np.triu(products[k]) + np.triu(products[k], 1).T

    def gaussian(n: float, s: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = s / max(1, n)
        return mean, p / max(1, n) - np.outer(mean, mean)

    pooled_mean, pooled = gaussian(counts.sum(), sums.sum(0), products.sum(0))
    means, whiteners = [], []
    for k in (0, 1):
        mean, own = gaussian(counts[k], sums[k], products[k]) if counts[k] else (pooled_mean, pooled)
        shrunk = (1 - shrinkage) * own + shrinkage * np.diag(np.diag(pooled)) + ridge * np.eye(d)
        means.append(mean)
        whiteners.append(np.linalg.inv(np.linalg.cholesky(shrunk)))
    return Discriminant(np.log((counts + 1) / (counts.sum() + 2)), np.array(means), np.array(whiteners))


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher: class 1 likelier) to rows with ``statistics``."""

    @F.pandas_udf("double")
    def rate(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(x.tolist(), float).reshape(len(x), -1)) if len(x) else [], dtype=float)

    return measured.withColumn("quality_score", rate("statistics"))
