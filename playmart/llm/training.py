"""Shared classifier utilities: bounded sampling of labelled texts and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, isnotnull, xxhash64

from playmart.llm.texts import text_or_empty


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning ``text`` and binary ``label``.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids are resolved by taking the
    maximum label and text. Only the sampled labels are broadcast, so the corpus is not shuffled.
    """
    valid_labels = labels.where(
        isnotnull("doc_id") & col(label_col).cast("double").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).drop("doc_id")
    )


def probability(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps.

    Returns the intercept followed by the weights. Targets are smoothed as in Platt scaling, so
    separable or single-class data gives finite weights. With no examples, all weights are zero.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])
    n_positive = labels.sum()
    n_negative = len(labels) - n_positive
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    l2_penalty = np.array([1e-9, *[penalty] * features.shape[1]])

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + l2_penalty @ weights**2 / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (probs - targets) + l2_penalty * weights
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.diag(
            l2_penalty
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
