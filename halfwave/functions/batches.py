"""Conversions between Spark's Arrow batches and NumPy matrices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when

from halfwave.functions.elements import is_complete

_VALUES_PER_BATCH = 1 << 18
_BUFFER_BYTES = 1 << 25
# A multiple of every register block height that BLAS kernels use.
_TILE_ROWS = 48


def row_slices(
    lengths: np.ndarray, max_values: int = _VALUES_PER_BATCH
) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    end_offsets = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        limit = end_offsets[start] - lengths[start] + max_values
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. lengths 2, 0, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def to_ragged(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values (nulls as NaN) and the length of each row (0 if null)."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    return vectors.flatten().to_numpy(zero_copy_only=False), lengths


def from_ragged(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array from flattened values and row lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def to_matrix(vectors: pa.Array, dim: int, dtype: type = np.float64) -> np.ndarray:
    """Stack vectors of length ``dim`` into a matrix. Null elements become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), dim).astype(dtype, copy=False)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return from_ragged(matrix.ravel(), np.full(*matrix.shape))


def split_by(
    batches: Iterable[pa.RecordBatch], key: str, *sort_columns: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group a task's rows by a non-null integer key, sorting each group by ``sort_columns``.

    Rows are grouped one bounded buffer at a time, so a key may be yielded more than once.
    """
    for batch in _coalesce_batches(batches):
        sorted_batch = batch.sort_by(
            [(column, "ascending") for column in (key, *sort_columns)]
        )
        groups = np.unique(
            sorted_batch[key].to_numpy(), return_index=True, return_counts=True
        )
        for key_value, start, count in zip(*groups):
            yield int(key_value), sorted_batch.slice(start, count)


def regroup_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. Input must be sorted by ``key``, a non-null integer column."""

    def iter_key_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, *ranges = np.unique(
                batch[key].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, *ranges)

    for _, group in groupby(
        iter_key_slices(), lambda key_slice: key_slice[key][0].as_py()
    ):
        yield pa.concat_batches(list(group))


def multiply_rows(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights`` with bitwise-identical results for equal rows in any batch.

    The summation order in BLAS depends on the input shape, so rows are multiplied in
    fixed-shape tiles.
    """
    n_rows, dim = rows.shape
    tiles = np.zeros((-(-n_rows // _TILE_ROWS), _TILE_ROWS, dim))
    tiles.reshape(-1, dim)[:n_rows] = rows
    return (tiles @ weights).reshape(-1, weights.shape[1])[:n_rows]


def map_complete_vectors(
    vector: Column | str,
    dim: int,
    batch_fn: Callable[[np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``batch_fn`` to matrices stacked from the vectors with ``dim`` finite elements.

    ``batch_fn`` must return one value of the SQL type ``result_type`` per matrix row. All other
    vectors map to null.
    """

    @arrow_udf(result_type)
    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        results = batch_fn(to_matrix(vectors.drop_null(), dim))
        if not vectors.null_count:
            return results
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))

    column = col(vector) if isinstance(vector, str) else vector
    return apply_to_batch(when(is_complete(column, dim), column))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BUFFER_BYTES:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
