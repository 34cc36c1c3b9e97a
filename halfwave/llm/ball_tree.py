"""Exact maximum inner-product search in one shard of integer vectors (Ram and Gray, 2012)."""

import heapq
from typing import NamedTuple, Self

import numpy as np

from halfwave.llm.leaders import HIGHEST_SCORE, LOWEST_SCORE, TopKCandidates

# Far larger than the rounding error of a bound, so that no true result is ever pruned.
_BOUND_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """A ball tree over the rows of an integer matrix, represented as serializable arrays.

    Each row of ``balls`` holds a node's center followed by its radius. Node i splits its row range
    evenly between its children, nodes 2i + 1 and 2i + 2.
    """

    ids: np.ndarray
    vectors: np.ndarray
    balls: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Self:
        """Build a tree with at most ``leaf_size`` rows per leaf. Requires ``leaf_size >= 2``."""
        depth = ((len(ids) - 1) // leaf_size).bit_length()
        order = np.arange(len(ids))
        balls = np.empty((2 ** (depth + 1) - 1, vectors.shape[1] + 1))
        for node, ball in enumerate(balls):
            rows = _node_row_slice(node, len(ids))
            points = vectors[order[rows]]
            center = points.mean(axis=0)
            radius, split_order = _radius_and_order(points - center)
            ball[:] = *center, radius + _BOUND_TOLERANCE * (
                np.linalg.norm(center) + radius
            )
            order[rows] = order[rows][split_order]
        return cls(ids[order], vectors[order], balls)

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        top_k: TopKCandidates,
        active: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` with every row that could rank for a query, excluding self-matches.

        The ``active`` queries traverse the tree together, visiting the highest-bound node first. A
        node is pruned for a query once the query's score threshold exceeds the node's upper bound.
        Return the number of inner products computed.
        """
        width = min(queries.shape[1], self.vectors.shape[1])
        heap = [(0.0, 0, np.arange(len(queries)) if active is None else active, np.inf)]
        n_products = 0
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.balls):
                child_bounds = upper_bounds(
                    queries[active], self.balls[2 * node + 1 : 2 * node + 3]
                )
                for child, bounds in enumerate(child_bounds, start=2 * node + 1):
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
                continue
            rows = _node_row_slice(node, len(self.ids))
            scores = _exact_products(
                queries[active, :width], self.vectors[rows, :width]
            )
            is_candidate = scores >= top_k.floors[active, None]
            if query_ids is not None:
                is_candidate &= query_ids[active, None] != self.ids[rows]
            query_indices, row_indices = is_candidate.nonzero()
            top_k.offer(
                active[query_indices], self.ids[rows][row_indices], scores[is_candidate]
            )
            n_products += scores.size
        return n_products


def upper_bounds(queries: np.ndarray, balls: np.ndarray) -> np.ndarray:
    """Return an upper bound on the score for each ball and query. Their dimensions may differ."""
    width = min(queries.shape[1], balls.shape[1] - 1)
    float_queries = queries[:, :width].astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", float_queries, float_queries))
    return np.maximum(
        balls[:, :width] @ float_queries.T + balls[:, -1:] * norms, LOWEST_SCORE
    )


def _node_row_slice(node: int, n_rows: int) -> slice:
    depth = (node + 1).bit_length() - 1
    index_in_level = node + 1 - 2**depth
    return slice(
        n_rows * index_in_level >> depth, n_rows * (index_in_level + 1) >> depth
    )


def _radius_and_order(offsets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the largest offset norm and the row order along an axis between two distant points."""
    squared_norms = np.einsum("ij,ij->i", offsets, offsets)
    farthest = offsets[squared_norms.argmax()]
    opposite = offsets[(squared_norms - 2 * offsets @ farthest).argmax()]
    return np.sqrt(squared_norms.max()), (offsets @ (farthest - opposite)).argsort()


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to the score range.

    Use float64 if no partial sum can exceed 2**53, and fall back to Python integers otherwise.
    """
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).max(initial=0) * np.abs(right).sum(axis=1).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return products.clip(LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
