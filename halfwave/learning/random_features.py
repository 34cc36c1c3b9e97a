"""Linear models on random ReLU features: rectified dot products with fixed Gaussian vectors.

Such features make a nonlinear problem nearly linear (Rahimi and Recht, 2008). Both models minimize
an L2-penalized squared error, so they can be solved from one small matrix aggregated in a scan.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfwave.functions.batches import map_complete_vectors, multiply_rows, to_matrix
from halfwave.functions.elements import is_complete, is_finite
from halfwave.functions.portable import portable_weights
from halfwave.learning.examples import (
    labeled_training_rows,
    row_weights,
    split_for_scoring,
    summarize_classes,
    training_rows,
)
from halfwave.learning.least_squares import condense, solve
from halfwave.learning.totals import reduce_over_tasks, sum_over_batches

_log = logging.getLogger(__name__)

# Part of the regression's definition, which other systems rely on to recompute its features.
_REGRESSION_FEATURE_DIVISOR = 8


class FeatureRegression(NamedTuple):
    """Predicts ``max(0, x @ weights) @ coefficients + intercept``.

    If there were no training rows, ``coefficients`` has no columns and the model predicts null.
    """

    weights: np.ndarray
    coefficients: np.ndarray
    intercept: np.ndarray

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``predicted``, which is null unless ``embedding`` is complete."""

        def predict_batch(inputs: np.ndarray) -> pa.Array:
            if not self.intercept.size:
                return pa.nulls(len(inputs), pa.float64())
            return pa.array(_compute_outputs(self, inputs)[:, 0])

        predicted = map_complete_vectors(
            "embedding", len(self.weights), predict_batch, "double"
        )
        return vectors.withColumn("predicted", predicted)


class FeatureClassifier(NamedTuple):
    """Computes one output per label as ``FeatureRegression`` does, and picks the largest."""

    weights: np.ndarray
    coefficients: np.ndarray
    intercept: np.ndarray
    labels: np.ndarray

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``usable`` (whether ``embedding`` is complete) and the ``predicted`` label."""
        dim = len(self.weights)

        def classify(inputs: np.ndarray) -> pa.Array:
            if not self.labels.size:
                return pa.nulls(len(inputs), pa.int32())
            blocks = split_for_scoring(inputs, len(self.labels))
            best = np.concatenate(
                [_compute_outputs(self, block).argmax(axis=1) for block in blocks]
            )
            return pa.array(self.labels[best])

        return vectors.withColumns(
            {
                "usable": is_complete("embedding", dim),
                "predicted": map_complete_vectors("embedding", dim, classify, "int"),
            }
        )


def fit_regression(
    examples: DataFrame,
    dim: int,
    n_features: int = 128,
    penalty: float = 0.001,
    seed: int = 42,
) -> FeatureRegression:
    """Fit a ridge regression on the training rows that have a finite ``response``.

    The model minimizes the mean squared error plus ``penalty`` times the sum of its squared
    coefficients. The features use the portable weights of ``seed``, divided by 8.

    Tasks reduce their rows by QR decomposition (Demmel et al., 2012). Forming the normal equations
    would square outliers, and one value of 1e9 would destroy the precision of all other rows.
    """
    weights = (
        portable_weights(seed, range(dim), n_features) / _REGRESSION_FEATURE_DIVISOR
    )
    shape = (1 + n_features, 2 + n_features)

    def build_augmented_matrix(batch: pa.RecordBatch) -> np.ndarray:
        inputs = to_matrix(batch["embedding"], dim)
        return np.column_stack(
            [_design_matrix(inputs, weights), batch["response"].to_numpy()]
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return reduce(condense, map(build_augmented_matrix, batches), np.zeros(shape))

    rows = training_rows(examples, dim).filter(is_finite(col("response")))
    system = reduce_over_tasks(
        rows.select("embedding", "response"), reduce_partition, shape, condense
    )
    if not system.any():
        return FeatureRegression(weights, *_empty_parameters(n_features))

    # The first design column is all ones, so its norm is the square root of the row count.
    sqrt_penalty = math.sqrt(penalty) * np.linalg.norm(system[:, 0])
    solution = solve(np.vstack([system, sqrt_penalty * np.eye(*shape)[1:]]))[:, None]
    return FeatureRegression(weights, solution[1:], solution[0])


def fit_classifier(
    examples: DataFrame,
    dim: int,
    n_features: int = 256,
    penalty: float = 0.02,
    seed: int = 42,
    max_influence: float = 10.0,
) -> FeatureClassifier:
    """Fit a ridge classifier on the one-hot encoded ``label`` of the training rows.

    The weights are divided by the typical input norm, so that ``penalty`` is scale-invariant. Rows
    are weighted so that none influences the fit more than a row of ``max_influence`` times that
    norm.
    """
    rows = labeled_training_rows(examples, dim).select("embedding", "label")
    labels, _, typical_norm = summarize_classes(rows)
    weights = portable_weights(seed, range(dim), n_features) / typical_norm
    if not labels.size:
        return FeatureClassifier(weights, *_empty_parameters(n_features), labels)
    n_terms = 1 + n_features

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        inputs = to_matrix(batch["embedding"], dim)
        sample_weights = row_weights(inputs, max_influence * typical_norm)
        design = _design_matrix(inputs, weights) * sample_weights
        sums_by_label = np.zeros((len(labels), n_terms))
        np.add.at(
            sums_by_label,
            labels.searchsorted(batch["label"].to_numpy()),
            design * sample_weights,
        )
        return np.hstack([design.T @ design, sums_by_label.T])

    totals = sum_over_batches(
        rows, build_normal_equations, (n_terms, n_terms + len(labels))
    )
    gram, targets = np.hsplit(totals, [n_terms])
    penalties = penalty * gram[0, 0] * np.diag([0] + [1] * n_features)
    solution = np.linalg.solve(gram + penalties, targets)
    return FeatureClassifier(weights, solution[1:], solution[0], labels)


def _compute_outputs(
    model: FeatureRegression | FeatureClassifier, inputs: np.ndarray
) -> np.ndarray:
    features = np.maximum(multiply_rows(inputs, model.weights), 0)
    return multiply_rows(features, model.coefficients) + model.intercept


def _design_matrix(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the ReLU features with a leading column of ones for the intercept."""
    return np.hstack([np.ones((len(inputs), 1)), np.maximum(inputs @ weights, 0)])


def _empty_parameters(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    _log.warning("there are no usable training rows; the model will predict null")
    return np.zeros((n_features, 0)), np.zeros(0)
