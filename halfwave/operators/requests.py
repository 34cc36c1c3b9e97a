"""Generate rectified Gaussian matrices on request, balancing skewed request sizes across tasks.

Requests are split into row slices, and only the slice bounds are shuffled. A very large request
is therefore spread across all tasks, and generated values are never shuffled.

A request with a ``draw_key`` gets the matrix of ``rectified_gaussian_vectors`` for that seed. Other
requests each get their own matrix, derived from the ``seed`` argument (random by default).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
)

from halfwave.functions.batches import row_slices, to_ragged
from halfwave.functions.normal import resolve_seed, row_key, standard_normals
from halfwave.operators.packed import pack_floats
from halfwave.session import task_count
from halfwave.sources.gaussian import with_drawn_embedding

MATRIX_ROW_SCHEMA = "request_id bigint, row_no bigint, dim int, embedding array<float>"
BLOCK_SCHEMA = (
    "request_id bigint, first_row bigint, n_rows int, dim int, payload binary"
)

_VALUES_PER_SLICE = 1 << 15
# A request's slice offsets must fit in one array, so the largest requests use longer slices.
_MAX_SLICES_PER_REQUEST = 1 << 22
# Spark arrays must be under 2 GiB at 33 bits per element; row and value counts are 64-bit.
_MAX_ARRAY_LENGTH = (2**31 - 64) * 8 // 33
_MAX_COUNT = 2**63 - 1


def rejection_reason() -> Column:
    """Return the reason a request fails validation, or null if it is valid."""
    return (
        when(col("n_rows").isNull(), "missing_n_rows")
        .when(col("n_rows") < 0, "negative_n_rows")
        .when(col("dim").isNull(), "missing_dim")
        .when(col("dim") < 1, "dim_below_one")
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests, deduplicated by ``request_id``, with an added ``reason`` column."""
    return (
        requests.withColumn("reason", rejection_reason())
        .filter(col("reason").isNotNull())
        .dropDuplicates(["request_id"])
    )


def draw_requested_rows(requests: DataFrame, seed: int | None = None) -> DataFrame:
    """Generate a rectified Gaussian matrix for each distinct valid request.

    Returns ``(request_id, row_no, dim, embedding)``. Raises ``ValueError`` with the request id if
    a valid request exceeds Spark's size limits.
    """
    rows = _split_requests(requests, seed).select(
        "request_id",
        explode(sequence("first_row", "last_row")).alias("row_no"),
        "dim",
        "seed",
    )
    key = row_key(col("seed"), "row_no")
    return with_drawn_embedding(rows, key, col("dim"), rectified=True).drop("seed")


def draw_requested_blocks(requests: DataFrame, seed: int | None = None) -> DataFrame:
    """Generate the ``draw_requested_rows`` matrices as buffers that tensor libraries map directly.

    Returns ``(request_id, first_row, n_rows, dim, payload)``. Each payload holds about 128 KiB of
    complete rows as little-endian floats, so a small matrix fits in a single block.
    """
    row_numbers = sequence("first_row", "last_row")
    slices = _split_requests(requests, seed).select(
        "request_id",
        "first_row",
        (col("last_row") - col("first_row") + 1).cast("int").alias("n_rows"),
        "dim",
        transform(row_numbers, lambda row_no: row_key(col("seed"), row_no)).alias(
            "keys"
        ),
    )
    return slices.mapInArrow(_draw_blocks, BLOCK_SCHEMA)


def _n_values() -> Column:
    return col("n_rows").cast("double") * col("dim")


def _split_requests(requests: DataFrame, seed: int | None) -> DataFrame:
    """Return evenly partitioned row slices: ``(request_id, dim, seed, first_row, last_row)``."""
    valid = (
        requests.filter(rejection_reason().isNull() & (col("n_rows") > 0))
        .select("request_id", "n_rows", "dim", "draw_key")
        .dropDuplicates(["request_id"])
    )
    request_id = col("request_id")
    oversized = when(
        (col("dim") > _MAX_ARRAY_LENGTH) | (_n_values() > _MAX_COUNT), request_id
    )
    n_values, oversized_id = valid.agg(F.sum(_n_values()), F.min(oversized)).first()
    if oversized_id is not None:
        raise ValueError(
            f"request {oversized_id} asks for more than a Spark table can hold"
        )
    # Spark sizes shuffle partitions by bytes, which here don't reflect the downstream workload.
    n_tasks = task_count(requests.sparkSession, n_values or 0)
    n_cores = requests.sparkSession.sparkContext.defaultParallelism
    if n_tasks > n_cores:
        # A few huge requests can share a partition, leaving one task to explode all their slices.
        valid = valid.repartition(n_cores)

    rows_per_slice = greatest(
        ceil(_VALUES_PER_SLICE / col("dim")),
        ceil(col("n_rows") / _MAX_SLICES_PER_REQUEST),
    )
    slice_starts = sequence(lit(0), col("n_rows") - 1, rows_per_slice)
    return (
        valid.withColumn("first_row", explode(slice_starts))
        .repartition(n_tasks, "request_id", "first_row")
        .select(
            "request_id",
            "dim",
            coalesce("draw_key", row_key(resolve_seed(seed), "request_id")).alias(
                "seed"
            ),
            "first_row",
            (least(col("first_row") + rows_per_slice, "n_rows") - 1).alias("last_row"),
        )
    )


def _draw_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["dim"].to_numpy().astype(np.int64)
        sizes = dims * batch["n_rows"].to_numpy()
        for chunk in row_slices(sizes):
            keys, n_rows = to_ragged(batch["keys"][chunk])
            values = np.maximum(
                standard_normals(keys, np.repeat(dims[chunk], n_rows)), 0
            )
            payloads = pack_floats(values, sizes[chunk])
            yield batch[chunk].drop_columns("keys").append_column("payload", payloads)
