"""Signal propagation through a deep ReLU network with normally distributed weights."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from halfwave.functions.batches import to_matrix
from halfwave.functions.elements import is_complete
from halfwave.functions.portable import portable_weights

_UNIT_TOTALS_SCHEMA = (
    "depth int, pos int, n_vectors long, n_zero long, square_sum double"
)


def signal_by_depth(vectors: DataFrame, dim: int, max_depth: int) -> DataFrame:
    """Propagate complete vectors through ``max_depth`` square layers and summarize each output.

    Returns ``(depth, n_vectors, zero_share, mean_square, n_dead)``, where a dead unit is zero
    in every vector. Depth d uses ``portable_weights`` with seed d, scaled by sqrt(2 / dim),
    which preserves the mean square in expectation (He et al., 2015).

    All depths are computed in one scan, and only totals per depth and position are shuffled.
    """
    weights = [
        portable_weights(depth, range(dim), dim) for depth in range(1, max_depth + 1)
    ]
    unit_totals = (
        vectors.filter(is_complete("embedding", dim))
        .select("embedding")
        .mapInArrow(
            partial(_unit_totals, weights=weights, dim=dim), _UNIT_TOTALS_SCHEMA
        )
        .groupBy("depth", "pos")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_vectors", "n_zero", "square_sum"))
        )
    )
    n_elements = F.sum("n_vectors")
    return unit_totals.groupBy("depth").agg(
        F.max("n_vectors").alias("n_vectors"),
        (F.sum("n_zero") / n_elements).alias("zero_share"),
        (F.sum("square_sum") / n_elements).alias("mean_square"),
        count_if(col("n_zero") == col("n_vectors")).cast("int").alias("n_dead"),
    )


def _unit_totals(
    batches: Iterator[pa.RecordBatch], weights: list[np.ndarray], dim: int
) -> Iterator[pa.RecordBatch]:
    shape = (len(weights), dim)
    n_vectors = 0
    n_zero = np.zeros(shape, np.int64)
    square_sum = np.zeros(shape)
    for batch in batches:
        activations = to_matrix(batch["embedding"], dim)
        n_vectors += len(activations)
        for layer_index, layer_weights in enumerate(weights):
            activations = activations @ layer_weights
            activations *= math.sqrt(2 / dim)
            np.maximum(activations, 0, out=activations)
            n_zero[layer_index] += (activations == 0).sum(axis=0)
            square_sum[layer_index] += np.einsum("ij,ij->j", activations, activations)
    if n_vectors:
        layer_indices, positions = np.indices(shape, np.int32)
        yield pa.record_batch(
            {
                "depth": layer_indices.ravel() + 1,
                "pos": positions.ravel(),
                "n_vectors": np.full(layer_indices.size, n_vectors),
                "n_zero": n_zero.ravel(),
                "square_sum": square_sum.ravel(),
            }
        )
