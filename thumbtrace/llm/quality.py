"""A quality classifier: pooled random-indexing vectors, a two-layer network, and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from thumbtrace.llm.arrays import to_matrix, rows_of
from thumbtrace.llm.frames import Checkpoints, nest_columns, unnest_columns
from thumbtrace.llm.random_indexing import (
    FEATURE_WEIGHTS,
    FEATURES,
    WordVectors,
    learn_word_vectors,
    pool_texts,
    text_key,
)
from thumbtrace.llm.training import sample_labelled_documents, sigmoid, smooth_labels
from thumbtrace.operators.joins import skew_safe_join

_HIDDEN_UNITS = 32
_STEPS = 3000
_BATCH = 48
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
# Hold out every Nth example of each label from training to calibrate the temperature.
_CALIBRATION_SHARE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        feature_weights: np.ndarray | float = 1.0,
    ) -> Network:
        """Minimise cross-entropy with Adam, using a fixed seed. With no training examples, every logit is 0."""
        rng = np.random.default_rng(0)
        scaling_data = features if len(labels) else np.zeros((1, features.shape[1]))
        hidden_weights = rng.normal(
            0, features.shape[1] ** -0.5, (features.shape[1], _HIDDEN_UNITS)
        )
        params = [
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        ]
        network = cls(
            scaling_data.mean(axis=0),
            (scaling_data.std(axis=0) + 1e-3) / feature_weights,
            *params,
        )
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, _STEPS + 1) if len(labels) else ():
            batch_idx = rng.integers(len(labels), size=_BATCH)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = network.gradients(features[batch_idx], labels[batch_idx])
            for param, gradient, (first_moment, second_moment) in zip(
                params, gradients, moments
            ):
                gradient = gradient + _WEIGHT_DECAY * param
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy with respect to the weights and biases, in field order."""
        inputs, hidden, logits = self._layers(features)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
        return (
            inputs.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(keepdims=True),
        )

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    """The model returned by `train_quality`. Word vectors are stored as a table in the checkpoint directory."""

    word_vectors: WordVectors
    network: Network
    temperature: float


def train_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> QualityModel:
    """Train word vectors on all documents, and the network on at most `max_documents` labelled 0 or 1 in `labels`.

    Only the sample's pooled vectors are collected to the driver. With no labels, every text scores 0.5.
    """
    word_vectors = learn_word_vectors(documents)
    sample = sample_labelled_documents(documents, labels, max_documents)
    with Checkpoints(documents.sparkSession) as checkpoints:
        pooled = pool_texts(sample, word_vectors, rows_of, "array<float>", checkpoints)
        examples = skew_safe_join(
            sample.select("doc_id", "label", text_key().alias("key")), pooled, "key"
        )
        examples = checkpoints.keep(examples).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    features = to_matrix(examples["pooled"], FEATURES)
    targets = examples["label"].to_numpy()
    is_calibration = np.arange(1, len(targets) + 1) % _CALIBRATION_SHARE == 0
    network = Network.fit(
        features[~is_calibration], targets[~is_calibration], FEATURE_WEIGHTS
    )
    return QualityModel(
        word_vectors,
        network,
        fit_temperature(
            network.logits(features[is_calibration]), targets[is_calibration]
        ),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the predicted probability that the full `text` has label 1.

    Null, empty and blank texts are all scored as a text with no words. Every row gets a score, including duplicates.
    Other columns are preserved, but an existing `score` column is replaced. Empty input gives an empty result.
    """
    scores = pool_texts(
        documents,
        model.word_vectors,
        partial(_predict_scores, model.network, model.temperature),
        "double",
    )
    return unnest_columns(
        skew_safe_join(nest_columns(documents, key=text_key()), scores, "key"),
        score=col("pooled"),
    )


def _predict_scores(
    network: Network, temperature: float, features: np.ndarray
) -> pa.Array:
    # Round away floating-point error in the matrix product, which depends on the other rows in the batch.
    return pa.array(sigmoid(network.logits(features).round(9) / temperature))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that maximises the likelihood of the smoothed labels, or return 1 with no labels."""
    if not len(labels):
        return 1.0
    targets = smooth_labels(labels, labels.sum(), (1 - labels).sum())
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )
