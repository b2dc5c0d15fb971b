"""Utilities for fitting small classifiers on a bounded sample of labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, tanh, xxhash64

from factorloom.llm.frames import valid_utf8_text, save
from factorloom.operators.ranking import first_per_key

_NEWTON_STEPS = 12
_COORDINATE_SWEEPS = 30
_TOLERANCE = 1e-4


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents by id hash and return them as ``(doc_id, text, label)``.

    Labels other than 0 and 1 are ignored, as are labels with no matching document. An id with both labels is
    treated as 1, and an id with several texts contributes only one of them.
    """
    valid_labels = labels.select("doc_id", col(label_column).alias("label")).filter(
        "label IN (0, 1)"
    )
    by_doc = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    sampled_labels = (
        by_doc.agg(expr("int(max(label)) AS label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    sample = docs.select("doc_id", valid_utf8_text()).join(
        broadcast(save(sampled_labels)), "doc_id"
    )
    return first_per_key(sample, ["doc_id"], [xxhash64("text")])


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float,
    ridge: float,
    counts: np.ndarray | float = 1.0,
    max_steps: int = _NEWTON_STEPS,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the total log loss plus ``lasso * |w| + ridge * w^2 / 2``.

    ``counts`` holds the sample weights: the number of examples each row represents. Each Newton step is solved by
    coordinate descent. A pseudo-count of 0.5 per class is added with all-zero features, which keeps the intercept
    finite if a class is missing or the sample is empty.
    """
    design = np.ones((len(labels) + 1, features.shape[1] + 1), np.float32)
    design[:-1, 1:], design[-1, 1:] = features, 0
    targets = np.append(labels, 0.5)
    counts = np.append(np.broadcast_to(counts, len(labels)), 1)
    penalized = np.arange(design.shape[1]) > 0
    weights = np.zeros(design.shape[1])

    def compute_logits(candidate: np.ndarray) -> np.ndarray:
        return (design @ candidate.astype(np.float32)).astype(np.float64)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = compute_logits(candidate)
        coefs = candidate[1:]
        penalty = lasso * abs(coefs).sum() + ridge * coefs @ coefs / 2
        return (counts * (np.logaddexp(0, logits) - targets * logits)).sum() + penalty

    for _ in range(max_steps):
        probs = sigmoid(compute_logits(weights))
        curvature = (counts * np.maximum(probs * (1 - probs), 1e-4)).astype(np.float32)
        hessian = design.T @ (design * curvature[:, None]) + np.diag(
            ridge * penalized + 1e-9
        )
        gradient = (counts * (probs - targets)).astype(
            np.float32
        ) @ design + ridge * penalized * weights
        step = (
            _coordinate_descent(hessian, gradient, weights, lasso * penalized) - weights
        )
        current_loss = compute_loss(weights)
        while (
            abs(step).max() > _TOLERANCE and compute_loss(weights + step) > current_loss
        ):
            step /= 2
        if abs(step).max() <= _TOLERANCE:
            break
        weights += step
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    """Minimize the quadratic approximation around ``start`` plus the L1 penalty, one coordinate at a time."""
    weights = start.copy()
    for _ in range(_COORDINATE_SWEEPS):
        for i, row in enumerate(hessian):
            unpenalized = weights[i] * row[i] - gradient[i]
            thresholded = (
                np.sign(unpenalized) * max(abs(unpenalized) - lasso[i], 0) / row[i]
            )
            if thresholded != weights[i]:
                gradient = gradient + row * (thresholded - weights[i])
                weights[i] = thresholded
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def sigmoid_column(logit: Column) -> Column:
    """Apply the logistic function to a column, using tanh to avoid overflow."""
    return (1 + tanh(logit / 2)) / 2
