"""BK-trees of 64-bit fingerprints under Hamming distance (Burkhard and Keller, 1973).

A tree is stored as two arrays. ``values`` holds the nodes, root first. ``edges`` encodes each node's incoming
edge as ``parent_index * 65 + distance_to_parent``. Construction and search are both vectorized across
fingerprints and proceed one level at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from raincheck.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 512


class BKTree(NamedTuple):
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BKTree":
        """Build a tree from distinct values, as if they were inserted in order."""
        edges = np.full(len(values), -1, np.int32)
        pending = np.arange(1, len(values))
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + hamming(
                values[pending], values[parents]
            )
            unique_edges, first_idx, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_idx]] = unique_edges
            parents = pending[first_idx][inverse]
            is_pending = parents != pending
            pending = pending[is_pending]
            parents = parents[is_pending]
        return cls(values, edges)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, node indices) for the pairs within ``radius`` of each other.

        At a node at distance d, the triangle inequality limits the search to edges d - radius to d + radius.
        """
        children = np.argsort(self.edges)[1:]
        child_offsets = lengths_to_offsets(
            np.bincount(self.edges[1:], minlength=len(self.values) * _NUM_DISTANCES)
        )
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            node_idx = np.zeros(len(probe_idx), np.int64)
            while len(probe_idx):
                distance = hamming(probes[probe_idx], self.values[node_idx])
                is_match = distance <= radius
                yield probe_idx[is_match], node_idx[is_match]
                low = child_offsets[
                    node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
                ]
                high = child_offsets[
                    node_idx * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                probe_idx = np.repeat(probe_idx, high - low)
                node_idx = children[concat_ranges(low, high - low)]


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
