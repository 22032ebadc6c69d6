"""Bounded labelled samples and a small logistic regression for fitting on the driver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a fit may bring to the driver, and bytes of a text that may be among them.
SAMPLE_ROWS = 6_000
SAMPLE_TEXT_BYTES = 100_000


def labelled_rows(docs: DataFrame, labels: DataFrame, targets: list[str], rows: int = SAMPLE_ROWS, key: str = "doc_id") -> DataFrame:
    """Up to `rows` documents with all targets labelled, chosen by a hash of their key, so reruns agree.

    Conflicting labels of one key count as 1.
    """
    known = labels.dropna(subset=[key, *targets]).groupBy(key).agg(*(F.max(t).cast("int").alias(t) for t in targets))
    chosen = known.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(rows)
    return docs.join(F.broadcast(chosen), key)


def labelled_texts(docs: DataFrame, labels: DataFrame, targets: list[str], key: str = "doc_id") -> pd.DataFrame:
    """A sample of labelled texts, in a fixed order; very long and null texts are left out of the fit."""
    texts = docs.select(key, "text").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    return labelled_rows(texts, labels, targets, key=key).toPandas().sort_values([key, "text"], ignore_index=True)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method; without rows of both classes, a constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    if len(y) == 0 or y.min() == y.max():
        weights[-1] = 0.0 if len(y) == 0 else 8.0 * (2 * y[0] - 1)
        return weights
    shrink = penalty * len(y) * np.eye(len(weights))
    shrink[-1, -1] = 0
    for _ in range(30):
        p = logistic(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + shrink, x.T @ (y - p) - shrink @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights
