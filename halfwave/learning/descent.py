"""Gradient descent utilities for training on a single shard within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

_VALIDATION_STRIDE = 10


def is_validation_row(id_column: str) -> Column:
    """Flag one in ten ids by hash for validation, to measure progress on rows not trained on."""
    return xxhash64(lit("validation"), id_column) % _VALIDATION_STRIDE == 0


class Adam:
    """Adam optimizer (Kingma and Ba, 2015), holding the weights it updates."""

    _MEAN_DECAY = 0.9
    _SQUARE_DECAY = 0.99

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self.weights = weights.astype(np.float32)
        self._rate = rate
        self._mean = np.zeros_like(self.weights)
        self._square = np.zeros_like(self.weights)
        self._n_steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient update to ``weights``."""
        self._n_steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient * gradient - self._square)
        mean_bias_correction = 1 - self._MEAN_DECAY**self._n_steps
        square_bias_correction = 1 - self._SQUARE_DECAY**self._n_steps
        step_size = self._rate * square_bias_correction**0.5 / mean_bias_correction
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


class EpochSchedule(NamedTuple):
    """Minibatch schedule for one epoch, independent of shard size.

    Every shard takes the same number of steps, so their weight updates are similar in magnitude
    and can be usefully averaged. Larger shards just use larger minibatches.
    """

    n_sweeps: int
    steps_per_sweep: int

    def minibatches(
        self, n_rows: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield the row indices of each non-empty minibatch."""
        for _ in range(self.n_sweeps):
            yield from filter(
                len, np.array_split(rng.permutation(n_rows), self.steps_per_sweep)
            )
