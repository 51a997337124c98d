"""A Burkhard-Keller tree over 64-bit fingerprints, backed by flat arrays so that it can be stored in a row."""

from typing import NamedTuple

import numpy as np

from starloom.llm.batches import concat_ranges

_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A BK-tree with children keyed by Hamming distance to their parent. Node 0 is the root."""

    nodes: np.ndarray
    """The fingerprint of each node."""
    edges: np.ndarray
    """Edge keys, encoded as ``parent * 65 + distance``, in ascending order."""
    children: np.ndarray
    """The child node index of each edge."""

    @classmethod
    def build(cls, nodes: np.ndarray) -> "BKTree":
        """Build a tree from one or more fingerprints, level by level. The first node per edge key becomes the child."""
        incoming_edges = np.full(len(nodes), -1, np.int32)
        pending = np.arange(1, len(nodes))
        parents = np.zeros(len(nodes) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                nodes[pending], nodes[parents]
            )
            edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            incoming_edges[pending[first_idx]] = edges
            parents = pending[first_idx][inverse_idx]
            pending, parents = pending[pending != parents], parents[pending != parents]
        children = np.argsort(incoming_edges)[1:].astype(np.int32)
        return cls(nodes, incoming_edges[children], children)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node only needs to follow the edges from
        ``d - radius`` to ``d + radius``. The traversal is vectorized across all queries.
        """
        offsets = np.r_[
            0,
            np.bincount(
                self.edges, minlength=len(self.nodes) * _NUM_DISTANCES
            ).cumsum(),
        ]
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = [(query_idx[:0], node_idx[:0])]
        while len(query_idx):
            distance = hamming_distance(queries[query_idx], self.nodes[node_idx])
            matches.append(
                (query_idx[distance <= radius], node_idx[distance <= radius])
            )
            starts = offsets[
                node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            counts = (
                offsets[
                    node_idx * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                - starts
            )
            query_idx = np.repeat(query_idx, counts)
            node_idx = self.children[concat_ranges(starts, counts)]
        return tuple(np.concatenate(indices) for indices in zip(*matches))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int16)
