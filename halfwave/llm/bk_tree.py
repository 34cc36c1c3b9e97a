"""A BK-tree over 64-bit fingerprints under Hamming distance (Burkhard and Keller, 1973).

Nodes are indices into an array of distinct fingerprints, and index 0 is the root. A node has at
most one child at each distance, and that child's entire subtree lies at that distance from the
node. The parent array therefore fully describes the tree.
"""

from collections.abc import Iterator

import numpy as np

_N_DISTANCES = 65


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Return the parent of each non-root node. All nodes are inserted together, level by level."""
    parents = np.zeros(len(fingerprints), np.int32)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        edges = _edge_keys(fingerprints, parents[pending], pending)
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        subtree_roots = pending[first_indices][inverse]
        is_descendant = subtree_roots != pending
        pending = pending[is_descendant]
        parents[pending] = subtree_roots[is_descendant]
    return parents[1:]


def search_tree(
    fingerprints: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of probes and nodes at most ``radius`` bits apart, level by level.

    By the triangle inequality, a probe at distance d from a node need only follow the edges from
    d - radius to d + radius.
    """
    edges = _edge_keys(fingerprints, parents, np.arange(1, len(fingerprints)))
    children = edges.argsort() + 1
    edge_counts = np.bincount(edges, minlength=len(fingerprints) * _N_DISTANCES)
    edge_offsets = np.cumulative_sum(edge_counts, include_initial=True)

    probe = np.arange(len(probes))
    node = np.zeros(len(probes), np.int64)
    while len(probe):
        distance = np.bitwise_count(probes[probe] ^ fingerprints[node]).astype(np.int64)
        is_match = distance <= radius
        yield probe[is_match], node[is_match]
        starts = edge_offsets[node * _N_DISTANCES + np.maximum(distance - radius, 0)]
        ends = edge_offsets[
            node * _N_DISTANCES + np.minimum(distance + radius + 1, _N_DISTANCES)
        ]
        counts = ends - starts
        probe = np.repeat(probe, counts)
        node = children[
            np.repeat(ends - counts.cumsum(), counts) + np.arange(len(probe))
        ]


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    distances = np.bitwise_count(fingerprints[parents] ^ fingerprints[nodes])
    return parents.astype(np.int64) * _N_DISTANCES + distances
