"""Multiply vectors by Gaussian matrices that other systems can reproduce from a seed."""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from halfwave.functions.batches import (
    from_matrix,
    map_complete_vectors,
    multiply_rows,
    to_ragged,
)
from halfwave.functions.portable import portable_weights

_BLOCK_POSITIONS = 32
_MAX_CACHED_WEIGHTS = 1 << 23


def random_projection(vector: Column | str, n_outputs: int, seed: int) -> Column:
    """Project any vector to ``n_outputs`` doubles, preserving squared distances in expectation.

    Output j is the sum of ``weight(seed, j, p) * vector[p]`` over all positions, divided by the
    square root of ``n_outputs``. A null or empty vector yields zeros; a null element yields NaN.

    Each task generates weights on demand, so the maximum vector length need not be known and
    nothing is broadcast.
    """
    if n_outputs < 1:
        raise ValueError(f"n_outputs must be at least 1, got {n_outputs}")

    @arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @functools.lru_cache(_MAX_CACHED_WEIGHTS // (_BLOCK_POSITIONS * n_outputs))
        def get_block_weights(start: int) -> np.ndarray:
            return portable_weights(
                seed, range(start, start + _BLOCK_POSITIONS), n_outputs
            )

        for vectors in batches:
            sums = _multiply_ragged(vectors, get_block_weights, n_outputs)
            yield from_matrix(sums / math.sqrt(n_outputs))

    return project(vector)


def random_relu_features(
    vector: Column | str, dim: int, n_features: int, seed: int
) -> Column:
    """Compute ``n_features`` features by applying ReLU to dot products with Gaussian vectors.

    Each product is divided by the square root of ``dim``. The result is null unless the vector
    has exactly ``dim`` elements, all finite.
    """
    weights = portable_weights(seed, range(dim), n_features)

    def compute_features(inputs: np.ndarray) -> pa.Array:
        sums = multiply_rows(inputs, weights)
        return from_matrix(np.where(sums > 0, sums / math.sqrt(dim), 0))

    return map_complete_vectors(vector, dim, compute_features, "array<double>")


def _multiply_ragged(
    vectors: pa.Array, get_block_weights: Callable[[int], np.ndarray], n_outputs: int
) -> np.ndarray:
    """Multiply block by block to avoid padding every vector to the length of the longest."""
    values, lengths = to_ragged(vectors)
    offsets = lengths.cumsum() - lengths
    sums = np.zeros((len(vectors), n_outputs))
    rows = np.arange(len(vectors))
    for start in range(0, lengths.max(initial=0), _BLOCK_POSITIONS):
        rows = rows[lengths[rows] > start]
        positions = np.arange(start, start + _BLOCK_POSITIONS)
        block = values.take(offsets[rows, None] + positions, mode="clip")
        block[positions >= lengths[rows, None]] = 0
        sums[rows] += multiply_rows(block, get_block_weights(start))
    return sums
