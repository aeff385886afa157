"""BK-trees for Hamming-distance search over 64-bit fingerprints, stored together in flat arrays.

Each edge is labeled with the distance between parent and child, and every node in the child's
subtree is at that same distance from the parent. By the triangle inequality, a query at distance
``d`` from a node only needs to follow the edges labeled ``d - radius`` through ``d + radius``.
"""

from collections.abc import Iterator

import numpy as np

from auditloom.llm.arrays import lengths_to_offsets, parent_indices

_N_DISTANCES = 65
_MAX_VISITS = 50_000


def build_forest(buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Build one BK-tree per bucket, constructing all trees together level by level.

    ``buckets`` must be sorted in ascending order. Returns each node's incoming edge, encoded as
    ``parent * 65 + distance``, or -1 for a root.
    """
    parents = buckets.searchsorted(buckets)
    edges = np.full(len(prints), -1)
    pending = np.flatnonzero(parents != np.arange(len(prints)))
    while len(pending):
        parent_ids = parents[pending]
        keys = parent_ids * _N_DISTANCES + _hamming_distances(
            prints[pending], prints[parent_ids]
        )
        unique_keys, first_idx, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_keys
        parents[pending] = pending[first_idx][inverse]
        pending = np.delete(pending, first_idx)
    return edges


class BKForest:
    """A search index over the trees built by :func:`build_forest`."""

    def __init__(self, buckets: np.ndarray, prints: np.ndarray, edges: np.ndarray):
        self._buckets, self._prints = buckets, prints
        self._children = np.argsort(edges)
        n_edges = np.bincount(edges + 1, minlength=len(edges) * _N_DISTANCES + 1)
        self._first_child = np.cumsum(n_edges)

    def search(
        self, buckets: np.ndarray, prints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and node indices for the matches within ``radius`` in each query's bucket.

        Results are batched so that memory stays bounded regardless of the number of matches.
        """
        roots = self._buckets.searchsorted(buckets)
        active_queries = np.flatnonzero(
            self._buckets.take(roots, mode="clip") == buckets
        )
        stack = [(active_queries, roots[active_queries])]
        while stack:
            queries, nodes = stack.pop()
            distances = _hamming_distances(prints[queries], self._prints[nodes])
            yield queries[distances <= radius], nodes[distances <= radius]
            starts, ends = (
                self._first_child[
                    nodes * _N_DISTANCES + np.clip(distances + step, 0, _N_DISTANCES)
                ]
                for step in (-radius, radius + 1)
            )
            offsets = lengths_to_offsets(ends - starts)
            pair_idx = parent_indices(offsets)
            children = self._children[
                (starts - offsets[:-1])[pair_idx] + np.arange(len(pair_idx))
            ]
            for batch_start in range(0, len(pair_idx), _MAX_VISITS):
                batch = slice(batch_start, batch_start + _MAX_VISITS)
                stack.append((queries[pair_idx[batch]], children[batch]))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
