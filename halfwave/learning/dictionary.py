"""In-memory sparse dictionary for a single layer, used within a task.

The model is a k-sparse autoencoder with tied weights (Makhzani and Frey, 2014). Vectors are
L2-normalized so that a diverging layer trains like any other. Their mean, the center, is subtracted
to keep the same few features from dominating every vector. For the resulting direction d, feature i
has activation ``max(0, atom[i] . d + bias[i])``. Only the top k activations are kept, and the
weighted sum of their atoms approximates d.

Atoms are initialized to the positive and negative basis vectors, which is equivalent to keeping a
vector's k largest-magnitude coordinates. Training departs from this initialization only as far as
the validation error supports.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from halfwave.functions.batches import from_matrix, to_matrix
from halfwave.learning.descent import Adam, EpochSchedule

FEATURE_SCHEMA = "feature int, max_active int, atom array<float>, bias float"

_SPARE_ATOM_LENGTH = 0.5
_EPOCH_SCHEDULE = EpochSchedule(n_sweeps=6, steps_per_sweep=8)


class Dictionary(NamedTuple):
    """Sparse dictionary with one ``[atom, bias]`` row of ``weights`` per feature.

    Feature 0 is the center.
    """

    weights: np.ndarray
    max_active: int

    @classmethod
    def drawn(
        cls, vectors: np.ndarray, n_features: int, max_active: int, seed: int
    ) -> Self:
        """Initialize with the center of ``vectors``, signed basis atoms and shorter Gaussian atoms."""
        directions, _ = _normalize_rows(vectors)
        center = directions.sum(axis=0) / max(len(directions), 1)
        random_atoms = np.random.default_rng(seed).standard_normal(
            (n_features, len(center))
        )
        feature_weights = _axis_aligned_features(n_features, len(center))
        spare_mask = ~feature_weights.any(axis=1)
        feature_weights[spare_mask, :-1] = (
            _SPARE_ATOM_LENGTH * _normalize_rows(random_atoms[spare_mask])[0]
        )
        return cls(
            np.vstack([np.append(center, 0), feature_weights], dtype=np.float32),
            max_active,
        )

    @classmethod
    def from_table(cls, features: pa.Table) -> Self:
        """Build a dictionary from ``FEATURE_SCHEMA`` rows, given in any order."""
        sorted_features = features.sort_by("feature")
        atoms = to_matrix(
            sorted_features["atom"].combine_chunks(),
            len(sorted_features["atom"][0]),
            np.float32,
        )
        weights = np.column_stack([atoms, sorted_features["bias"].to_numpy()])
        return cls(weights, sorted_features["max_active"][0].as_py())

    def to_table(self, **constants: float) -> pa.Table:
        """Convert to ``FEATURE_SCHEMA`` rows, prepending a 64-bit column for each of ``constants``."""
        n_rows = len(self.weights)
        return pa.table(
            {
                **{name: np.full(n_rows, value) for name, value in constants.items()},
                "feature": np.arange(n_rows, dtype=np.int32),
                "max_active": np.full(n_rows, self.max_active, np.int32),
                "atom": from_matrix(self.weights[:, :-1]),
                "bias": self.weights[:, -1],
            }
        )

    def improved(
        self,
        vectors: np.ndarray,
        validation_mask: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> Self:
        """Return the dictionary after one epoch of minimizing squared error on ``vectors``.

        Rows in ``validation_mask`` are used only for validation. If an earlier checkpoint or the
        axis-aligned baseline significantly outperforms the final weights on them, return it instead.
        """
        inputs, _, _ = self._deviations(vectors)
        training = inputs[~validation_mask]
        validation = inputs[validation_mask]

        def evaluate_checkpoint(
            feature_weights: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            return feature_weights.copy(), _reconstruction_errors(
                feature_weights, validation, self.max_active
            )

        best = evaluate_checkpoint(
            _axis_aligned_features(len(self.weights) - 1, vectors.shape[1])
        )
        optimizer = Adam(self.weights[1:], learning_rate / math.sqrt(vectors.shape[1]))
        for step, batch_indices in enumerate(
            _EPOCH_SCHEDULE.minibatches(len(training), rng)
        ):
            if step.bit_count() <= 1:  # Validate at step 0 and at every power of two.
                best = min(
                    best,
                    evaluate_checkpoint(optimizer.weights),
                    key=lambda checkpoint: checkpoint[1].sum(),
                )
            optimizer.step(
                _gradient(optimizer.weights, training[batch_indices], self.max_active)
            )
        is_overfit = _is_significantly_positive(
            evaluate_checkpoint(optimizer.weights)[1] - best[1]
        )
        feature_weights = best[0] if is_overfit else optimizer.weights
        return self._replace(weights=np.vstack([self.weights[0], feature_weights]))

    def mean_error(self, vectors: np.ndarray) -> float:
        """Return the mean error relative to the center-only error, or 0 for empty input."""
        inputs, _, _ = self._deviations(vectors)
        return float(
            _reconstruction_errors(self.weights[1:], inputs, self.max_active).sum()
        ) / max(len(inputs), 1)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's activations and its relative squared errors (full and center-only)."""
        inputs, distances, norms = self._deviations(vectors)
        activations = _top_k_activations(self.weights[1:], inputs, self.max_active)
        residual_error = np.square(activations @ self.weights[1:, :-1] - inputs).sum(
            axis=1
        )
        center_error = np.where(norms > 0, np.square(distances, dtype=np.float64), 0)
        scaled_activations = np.column_stack(
            [norms, activations * (distances * norms)[:, None]]
        )
        return scaled_activations, residual_error * center_error, center_error

    def _deviations(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each normalized vector's direction and distance from the center, and original norm."""
        directions, norms = _normalize_rows(vectors)
        return *_normalize_rows(directions - self.weights[0, :-1]), norms


def _axis_aligned_features(n_features: int, width: int) -> np.ndarray:
    """Build zero-bias features from the signed basis vectors; any extra features are zero."""
    atoms = np.eye(n_features, width) - np.eye(n_features, width, -width)
    return np.column_stack([atoms, np.zeros(n_features)]).astype(np.float32)


def _is_significantly_positive(differences: np.ndarray) -> bool:
    """Check whether the mean exceeds two standard errors. Always false for fewer than five values."""
    return differences.sum() > 2 * np.linalg.norm(differences)


def _normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32), norms


def _top_k_activations(
    feature_weights: np.ndarray, inputs: np.ndarray, k: int
) -> np.ndarray:
    """Return each input's ReLU activations with all but the top k set to zero."""
    scores = inputs @ feature_weights[:, :-1].T + feature_weights[:, -1]
    top_k_indices = (
        np.arange(len(inputs))[:, None],
        np.argpartition(scores, -k, axis=1)[:, -k:],
    )
    activations = np.zeros_like(scores)
    activations[top_k_indices] = np.maximum(scores[top_k_indices], 0)
    return activations


def _reconstruction_errors(
    feature_weights: np.ndarray, inputs: np.ndarray, k: int
) -> np.ndarray:
    return np.square(
        _top_k_activations(feature_weights, inputs, k) @ feature_weights[:, :-1]
        - inputs
    ).sum(axis=1)


def _gradient(feature_weights: np.ndarray, inputs: np.ndarray, k: int) -> np.ndarray:
    """Compute the gradient of half the squared error.

    Weights are tied, so each atom gets both an encoder and a decoder term.
    """
    activations = _top_k_activations(feature_weights, inputs, k)
    residuals = activations @ feature_weights[:, :-1] - inputs
    score_gradients = (residuals @ feature_weights[:, :-1].T) * (activations > 0)
    return np.column_stack(
        [activations.T @ residuals + score_gradients.T @ inputs, score_gradients.sum(0)]
    )
