"""Array-backed BK-tree for Hamming distance search over 64-bit fingerprints.

See Burkhard and Keller, "Some approaches to best-match file searching" (1973). Construction and
search are vectorized across fingerprints and process one tree level at a time.
"""

from typing import NamedTuple

import numpy as np

# Distances range from 0 to 64 inclusive.
NUM_DISTANCES = 65


class BkTree(NamedTuple):
    """BK-tree with `nodes` stored in breadth-first order.

    `edges[i]` points to node i + 1 and is encoded as parent * 65 + distance. The edges are
    therefore sorted, and a node's children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build a tree from a non-empty array of int64 fingerprints, removing duplicates."""
        distinct = np.unique(fingerprints)
        nodes, pending = distinct[:1], distinct[1:]
        edges = np.empty(0, np.int64)
        parent = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parent * NUM_DISTANCES + _hamming_distance(
                pending, nodes[parent]
            )
            # The first fingerprint on each edge becomes the child; the rest go into its subtree.
            new_edges, first, child = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parent = np.delete(len(nodes) + child, first)
            nodes = np.append(nodes, pending[first])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first)
        return cls(nodes, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs differing by at most `radius` bits, as parallel arrays."""
        matched_queries = [queries[:0]]
        matched_nodes = [queries[:0]]
        node_idx = np.zeros(len(queries), np.int64)
        while len(queries):
            distance = _hamming_distance(queries, self.nodes[node_idx])
            matched_queries.append(queries[distance <= radius])
            matched_nodes.append(self.nodes[node_idx[distance <= radius]])
            # By the triangle inequality, only edges within `radius` of `distance` can have matches.
            min_edge = node_idx * NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node_idx * NUM_DISTANCES + np.minimum(
                distance + radius, NUM_DISTANCES - 1
            )
            end = np.searchsorted(self.edges, max_edge, "right")
            count = end - np.searchsorted(self.edges, min_edge)
            queries = np.repeat(queries, count)
            node_idx = (
                np.repeat(end - np.cumsum(count), count) + np.arange(len(queries)) + 1
            )
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
