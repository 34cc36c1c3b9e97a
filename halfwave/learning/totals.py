"""Aggregate a DataFrame into one model-sized array."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_N_REDUCE_PARTITIONS = 64


def reduce_over_tasks(
    rows: DataFrame,
    aggregate: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Apply ``aggregate`` to each task's batches and combine the results, starting from zeros.

    Empty partitions are skipped. Partial results are first combined on the executors in a fixed
    number of groups, so the data collected to the driver doesn't grow with the number of tasks.
    """

    def serialize(array: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"array": [array.astype(np.float64).reshape(shape).tobytes()]}
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        serialized = (item.as_py() for batch in batches for item in batch["array"])
        arrays = (np.frombuffer(item).reshape(shape) for item in serialized)
        return reduce(combine, arrays, np.zeros(shape))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield serialize(aggregate(chain([first], batches)))

    def combine_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize(merge_partials(batches))

    partials = (
        rows.mapInArrow(aggregate_partition, "array binary")
        .withColumn("lane", spark_partition_id() % _N_REDUCE_PARTITIONS)
        .groupBy("lane")
        .applyInArrow(combine_group, "array binary")
    )
    return merge_partials(partials.toArrow().to_batches())


def sum_over_batches(
    rows: DataFrame,
    aggregate: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate`` to each batch of rows and sum the resulting arrays."""
    return reduce_over_tasks(rows, lambda batches: sum(map(aggregate, batches)), shape)
