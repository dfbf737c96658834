"""Shared training utilities for the learned filters: bounded sampling of labelled documents and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from thumbtrace.llm.frames import deduplicate_by_id


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most `max_documents` labelled documents by ID hash, returning `doc_id`, `text` and `label`.

    `labels` has columns `doc_id` and `label`. Labels other than 0 and 1 are ignored, and a document with both is
    labelled 1. Capping the sample size allows its IDs to be broadcast, which avoids shuffling the text.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sample = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = sample.orderBy(xxhash64(lit("sample"), "doc_id"), "doc_id").limit(
        max_documents
    )
    return deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text").join(
        broadcast(sample), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def smooth_labels(labels: np.ndarray, positives: float, negatives: float) -> np.ndarray:
    """Smooth binary labels with Laplace's rule of succession, so that separable classes still give a finite fit."""
    return np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))


@dataclass(frozen=True)
class PlattScaler:
    """Maps a raw score to the probability of label 1 using Platt scaling."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> PlattScaler:
        """Maximise the likelihood using Newton's method with a step-halving line search."""
        weights = np.ones(len(scores)) if weights is None else weights
        targets = smooth_labels(
            labels, weights[labels == 1].sum(), weights[labels == 0].sum()
        )
        features = np.column_stack([scores, np.ones(len(scores))])
        coefs = np.zeros(2)

        def loss(candidate_coefs: np.ndarray) -> float:
            logits = features @ candidate_coefs
            return weights @ (np.logaddexp(0, logits) - targets * logits)

        for _ in range(100):
            probs = sigmoid(features @ coefs)
            hessian = (
                features.T * (weights * probs * (1 - probs))
            ) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
            while np.abs(step).max() > 1e-7 and loss(coefs - step) > loss(coefs):
                step /= 2
            coefs -= step
            if np.abs(step).max() <= 1e-7:
                break
        return cls(*coefs.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
