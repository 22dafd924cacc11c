"""Bounded samples of labelled documents, and linear models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many labelled documents is held out of every fit.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is held out: its id's CRC-32 is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of up to ``per_class`` documents of either class,
    without those held out. Which ones depends on their ids only."""
    known = labels.filter(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(chosen[0].union(chosen[1]), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 15) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Sparse weights and intercept of a logistic regression with an absolute
    penalty on the weights (accelerated proximal gradient)."""
    n, k = x.shape
    pace = 4 / max(1e-9, np.linalg.norm(np.column_stack([x, np.ones(n)]), 2) ** 2 / n)
    w, look, t = np.zeros(k + 1), np.zeros(k + 1), 1.0
    for _ in range(steps):
        error = sigmoid(x @ look[:-1] + look[-1]) - y
        new = look - pace * np.append(x.T @ error, error.sum()) / n
        new[:-1] = np.sign(new[:-1]) * np.maximum(0, np.abs(new[:-1]) - pace * penalty)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        look, w, t = new + (t - 1) / after * (new - w), new, after
    return w[:-1], float(w[-1])


def fold_of(n: int) -> np.ndarray:
    """A fixed assignment of rows to folds."""
    return np.random.default_rng(5).permutation(n) % FOLDS
