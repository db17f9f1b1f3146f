"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> list[tuple[str, int]]:
    """Up to ``rows`` texts with their 0/1 label, for training on the driver.

    Documents set aside for testing never enter. The sample is spread over the
    ids by a hash and is the same in every run. Texts over ``longest``
    characters and labels that contradict each other are passed over, so what
    reaches the driver is bounded by ``rows * longest``.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min(label).alias("least"), F.max(label).alias("most"))
             .where("least = most").select("doc_id", F.col("least").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    found = texts.join(chosen, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "label").collect()
    return [(r.text, int(r.label)) for r in found[:rows]]


def logistic_fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of an L2-penalised logistic regression by Newton's method; the last one is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = penalty * len(x) * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
