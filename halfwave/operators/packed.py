"""Dense matrices stored as row-major binary buffers of little-endian 32-bit floats.

Spark has no built-in function to decode floats from bytes, so tasks view each batch of buffers as
one NumPy array. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, when

from halfwave.functions.batches import positions_within_runs, from_ragged, row_slices

ROW_SCHEMA = "matrix_id bigint, row_no bigint, embedding array<float>"

_FLOAT = np.dtype("<f4")


def packed_status() -> Column:
    """Return a matrix's validation status: 'ok', 'bad_shape' or 'bad_payload'.

    'bad_shape' means that ``n_rows`` or ``dim`` is null or out of range, and 'bad_payload' that
    ``payload`` doesn't contain exactly ``n_rows * dim`` floats.
    """
    valid_shape = (col("n_rows") >= 0) & (col("dim") >= 1)
    # Compare float counts, because the expected byte count can overflow for very large shapes.
    n_floats = octet_length("payload") / _FLOAT.itemsize
    size_ok = n_floats == col("n_rows").cast("long") * col("dim")
    return (
        when(valid_shape & size_ok, "ok")
        .when(valid_shape, "bad_payload")
        .otherwise("bad_shape")
    )


def rectify_packed(matrices: DataFrame) -> DataFrame:
    """Apply ReLU to each packed ``payload``, returning ``(matrix_id, status, payload, n_zero)``.

    ``payload`` and ``n_zero`` are null unless ``packed_status`` is 'ok'. Values that ReLU doesn't
    zero are preserved bit for bit, including NaNs.
    """
    rectify_udf = arrow_udf(_rectify_buffers, "payload binary, n_zero bigint")
    return (
        matrices.withColumn("status", packed_status())
        .withColumn(
            "rectified", rectify_udf(when(col("status") == "ok", col("payload")))
        )
        .select("matrix_id", "status", "rectified.*")
    )


def unpack_rows(matrices: DataFrame) -> DataFrame:
    """Unpack valid matrices into row vectors: ``(matrix_id, row_no, embedding)``."""
    return (
        matrices.filter(packed_status() == "ok")
        .select("matrix_id", "n_rows", "dim", "payload")
        .mapInArrow(_unpack_buffers, ROW_SCHEMA)
    )


def invalid_matrices(matrices: DataFrame) -> DataFrame:
    """Return the matrices that ``unpack_rows`` filters out, with an added ``reason`` column."""
    return matrices.withColumn("reason", packed_status()).filter(col("reason") != "ok")


def pack_floats(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize a flat array into consecutive binary payloads of ``sizes`` floats each."""
    offsets = np.concatenate([[0], sizes.cumsum()]) * _FLOAT.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(values.astype(_FLOAT, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _unpack_floats(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a float view of Arrow's contiguous data buffer and the float count per payload."""
    filled = payloads.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    floats = np.frombuffer(data[bounds[0] : bounds[-1]], _FLOAT)
    return floats, np.diff(bounds) // _FLOAT.itemsize


def _rectify_buffers(payloads: pa.Array) -> pa.Array:
    values, sizes = _unpack_floats(payloads)
    zero_mask = values <= 0
    # Copy the floats as integers to preserve NaN bit patterns.
    rectified = np.where(zero_mask, 0, values.view(np.uint32)).view(_FLOAT)
    cumulative_zeros = np.concatenate([[0], zero_mask.cumsum()])[sizes.cumsum()]
    columns = [pack_floats(rectified, sizes), np.diff(cumulative_zeros, prepend=0)]
    return pa.StructArray.from_arrays(
        columns, ["payload", "n_zero"], mask=payloads.is_null()
    )


def _unpack_buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, n_rows, dims = (
            batch[column].to_numpy() for column in ("matrix_id", "n_rows", "dim")
        )
        for chunk in row_slices(n_rows * dims):
            values, _ = _unpack_floats(batch["payload"][chunk])
            yield pa.record_batch(
                {
                    "matrix_id": np.repeat(ids[chunk], n_rows[chunk]),
                    "row_no": positions_within_runs(n_rows[chunk]),
                    "embedding": from_ragged(
                        values, np.repeat(dims[chunk], n_rows[chunk])
                    ),
                }
            )
