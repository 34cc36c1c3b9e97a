"""Per-unit ReLU activation statistics, where a unit is one position in a layer's vectors.

Only vectors that match their layer's width are counted, since positions in the others don't map
to units. A unit is active if its element is finite and positive.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    spark_partition_id,
    when,
)

from halfwave.functions.batches import split_by, to_matrix
from halfwave.operators.elements import finite_activations
from halfwave.operators.layers import filter_by_layer_width

UNIT_KEY = ["layer_id", "pos"]

_PAIR_COUNTS_SCHEMA = "layer_id long, pos_a int, pos_b int, n_both long, n_either long"
# Each 32-bit float is reduced to one bit, so a group is no larger than the input of one task.
_TASKS_PER_GROUP = 32
# Blocks bound the size of an output batch, and keep counts exact in 32-bit floats.
_BLOCK_UNITS = 256
_BLOCK_ROWS = 4096


def activation_profile(vectors: DataFrame, layers: DataFrame) -> DataFrame:
    """Compute the count, mean and maximum of each unit's rectified finite elements.

    ``unit_state`` is 'dead' if never active, 'always_on' if always active, and 'mixed' otherwise.
    """
    n_active = col("n_active")
    state = when(n_active == 0, "dead").when(n_active == col("n_values"), "always_on")
    return (
        finite_activations(
            filter_by_layer_width(vectors.select("layer_id", "embedding"), layers)
        )
        .groupBy(*UNIT_KEY)
        .agg(
            count("*").alias("n_values"),
            count_if(col("value") > 0).alias("n_active"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("unit_state", state.otherwise("mixed"))
    )


def coactivation(vectors: DataFrame, layers: DataFrame) -> DataFrame:
    """Count coactivations per unit pair: ``(layer_id, pos_a, pos_b, n_both, n_either, overlap)``.

    Pairs that are never active together are omitted. The counts are the Gram matrix of the
    activation mask, which avoids exploding rows into pairs. Its size is quadratic in the width
    regardless of row count, so the bit-packed masks of a fixed number of tasks are grouped first.
    """
    return (
        filter_by_layer_width(vectors.select("layer_id", "embedding"), layers)
        .mapInArrow(_pack_flags, "layer_id long, n_rows long, width long, bits binary")
        .withColumn("group", floor(spark_partition_id() / _TASKS_PER_GROUP))
        .groupBy("layer_id", "group")
        .applyInArrow(_count_pairs, _PAIR_COUNTS_SCHEMA)
        .groupBy("layer_id", "pos_a", "pos_b")
        .agg(F.sum("n_both").alias("n_both"), F.sum("n_either").alias("n_either"))
        .filter(col("n_both") > 0)
        .withColumn("overlap", col("n_both") / col("n_either"))
    )


def values_and_flags(layer_batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert one layer's ``filter_by_layer_width`` rows to a matrix and its activation mask."""
    values = to_matrix(
        layer_batch["embedding"], layer_batch["width"][0].as_py(), np.float32
    )
    return values, (values > 0) & (values < np.inf)


def _pack_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for layer_id, layer_batch in split_by(batches, "layer_id"):
        _, mask = values_and_flags(layer_batch)
        block = (layer_id, *mask.shape, np.packbits(mask).tobytes())
        yield pa.record_batch(
            [[value] for value in block], ["layer_id", "n_rows", "width", "bits"]
        )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count coactivations over one layer's blocks. The diagonal holds the per-unit counts."""
    n_both = 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        layer_id = block["layer_id"]
        n_rows = block["n_rows"]
        width = block["width"]
        bits = np.unpackbits(
            np.frombuffer(block["bits"], np.uint8), count=n_rows * width
        )
        for start in range(0, n_rows, _BLOCK_ROWS):
            mask = bits.reshape(n_rows, width)[start : start + _BLOCK_ROWS].astype(
                np.float32
            )
            n_both += (mask.T @ mask).astype(np.int64)

    n_active = np.diag(n_both)
    for start in range(0, width, _BLOCK_UNITS):
        # Emit all pairs, since a pair with no coactivations here may have some in another group.
        a, b = np.triu_indices(min(_BLOCK_UNITS, width - start), start + 1, width)
        a += start
        yield pa.record_batch(
            {
                "layer_id": np.full(len(a), layer_id),
                "pos_a": a.astype(np.int32),
                "pos_b": b.astype(np.int32),
                "n_both": n_both[a, b],
                "n_either": n_active[a] + n_active[b] - n_both[a, b],
            }
        )
