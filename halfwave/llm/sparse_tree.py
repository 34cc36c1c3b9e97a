"""Exact inner-product search in one shard of sparse, non-negative integer vectors.

The tree is implicit in the row order: each node is a row range, and its children are its halves.
A node's scores are bounded by ``query . center + radius * |query|``. Any component that is zero in
the center is zero in all of the node's rows, so it is excluded from the query norm.
"""

import heapq
import math
from typing import NamedTuple, Self

import numpy as np

from halfwave.functions.batches import positions_within_runs
from halfwave.llm.leaders import TopKCandidates

_SKETCH_WIDTH = 64
_POWER_STEPS = 4
# A margin well above a bound's floating-point error, so that no true result is ever pruned.
_ROUND_UP_FACTOR = 1 + 2.0**-20


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format, with row offsets in ``starts``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Self:
        """Build a matrix whose rows have the given numbers of entries."""
        return cls(np.cumulative_sum(lengths, include_initial=True), columns, values)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def between(self, start: int, stop: int) -> Self:
        """Return the rows in ``[start, stop)``."""
        offsets = self.starts[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return type(self)(
            offsets - offsets[0], self.columns[entries], self.values[entries]
        )

    def take(self, row_indices: np.ndarray) -> Self:
        """Return the rows at ``row_indices``, in that order."""
        lengths = np.diff(self.starts)[row_indices]
        entries = np.repeat(self.starts[row_indices], lengths) + positions_within_runs(
            lengths
        )
        return self.of(lengths, self.columns[entries], self.values[entries])

    def project(self, column_map: np.ndarray) -> Self:
        """Remap the column indices, dropping columns that map to a negative index."""
        columns = column_map[self.columns]
        valid_entries = np.flatnonzero(columns >= 0)
        return type(self)(
            np.searchsorted(valid_entries, self.starts),
            columns[valid_entries],
            self.values[valid_entries],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` (one scalar or vector per entry) by row."""
        totals = np.zeros(
            (len(self.starts) - 1, *entry_values.shape[1:]), entry_values.dtype
        )
        nonempty_rows = np.flatnonzero(np.diff(self.starts))
        totals[nonempty_rows] = np.add.reduceat(
            entry_values, self.starts[nonempty_rows]
        )
        return totals


def tree_order(rows: SparseRows, n_columns: int, leaf_size: int) -> np.ndarray:
    """Return a row order in which recursive bisection keeps rows with shared columns together.

    Each range is sorted along the first principal component of a small random sketch of its rows.
    """
    n_rows = len(rows.starts) - 1
    rng = np.random.default_rng(0)
    buckets = rng.integers(_SKETCH_WIDTH, size=n_columns)
    flat_indices = rows.owners * _SKETCH_WIDTH + buckets[rows.columns]
    # A column that occurs in only one row says nothing about similarity, so it gets zero weight.
    column_counts = np.bincount(rows.columns, minlength=n_columns)
    signed_weights = rng.choice([-1, 1], n_columns) * np.log(
        np.maximum(column_counts, 1)
    )
    sketch = np.bincount(
        flat_indices, signed_weights[rows.columns], n_rows * _SKETCH_WIDTH
    )
    sketch = sketch.reshape(n_rows, _SKETCH_WIDTH)
    sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)

    def order_subtree(row_indices: np.ndarray) -> np.ndarray:
        if len(row_indices) <= leaf_size:
            return row_indices
        centered = sketch[row_indices] - sketch[row_indices].mean(axis=0)
        projections = centered @ centered[0]
        for _ in range(_POWER_STEPS):
            projections = centered @ (projections @ centered)
        halves = np.split(row_indices[projections.argsort()], [len(row_indices) // 2])
        return np.concatenate([order_subtree(half) for half in halves])

    return order_subtree(np.arange(n_rows))


def search_tree(
    ids: np.ndarray,
    rows: SparseRows,
    queries: SparseRows,
    top_k: TopKCandidates,
    leaf_size: int,
) -> int:
    """Add each query's candidate rows to ``top_k``, and return the number of scores computed.

    All queries share one best-first traversal, ordered by upper bound. A query prunes a node once
    its score threshold exceeds that node's bound.
    """
    n_columns = max(rows.columns.max(initial=0), queries.columns.max(initial=0)) + 1
    heap, n_scores = [], 0

    def push_node(
        start: int, stop: int, active: np.ndarray, active_queries: SparseRows
    ) -> None:
        bounds = upper_bounds(rows.between(start, stop), active_queries, n_columns)
        heapq.heappush(heap, (-bounds.max(initial=0), start, stop, active, bounds))

    if len(ids):
        push_node(0, len(ids), np.arange(len(top_k.floors)), queries)
    while heap:
        _, start, stop, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.floors[active]]
        if not len(active):
            continue
        active_queries = queries.take(active)
        if stop - start > leaf_size:
            middle = (start + stop) // 2
            push_node(start, middle, active, active_queries)
            push_node(middle, stop, active, active_queries)
        else:
            scores = _exact_scores(rows.between(start, stop), active_queries, n_columns)
            query_indices, row_indices = (
                scores >= top_k.floors[active, None]
            ).nonzero()
            top_k.offer(
                active[query_indices],
                ids[start + row_indices],
                scores[query_indices, row_indices],
            )
            n_scores += scores.size
    return n_scores


def upper_bounds(rows: SparseRows, queries: SparseRows, n_columns: int) -> np.ndarray:
    """Return an upper bound on each query's score against any of ``rows``.

    The centroid is rounded up to integers, so the squared distances from it are exact. All later
    steps round up as well.
    """
    column_sums = np.bincount(rows.columns, rows.values, n_columns)
    center = np.ceil(column_sums / (len(rows.starts) - 1)).astype(np.int64)
    squared_distances = (
        rows.sums(rows.values * (rows.values - 2 * center[rows.columns]))
        + center @ center
    )
    radius = math.isqrt(squared_distances.max()) + 1
    weights = queries.values.astype(np.float64)
    center_values = center[queries.columns]
    query_norms = np.sqrt(queries.sums(weights * weights * (center_values > 0)))
    return (
        queries.sums(weights * center_values) + radius * query_norms
    ) * _ROUND_UP_FACTOR


def _exact_scores(rows: SparseRows, queries: SparseRows, n_columns: int) -> np.ndarray:
    """Return the integer inner product of every query with every row."""
    is_used = np.bincount(rows.columns, minlength=n_columns) > 0
    column_map = np.where(is_used, is_used.cumsum() - 1, -1)
    dense = np.zeros((is_used.sum(), len(rows.starts) - 1), np.int64)
    dense[column_map[rows.columns], rows.owners] = rows.values
    projected = queries.project(column_map)
    return projected.sums(dense[projected.columns] * projected.values[:, None])
