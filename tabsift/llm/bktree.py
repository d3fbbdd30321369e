"""A Burkhard-Keller tree for Hamming distance search over 64-bit values, stored in two flat arrays."""

from typing import NamedTuple

import numpy as np

# The distance between a child and its parent ranges from 0 to 64 inclusive.
_NUM_DISTANCES = 65


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)


class BKTree(NamedTuple):
    """A BK-tree with nodes in level order in ``values``, and ``65 * parent + distance`` per node in ``edges``.

    Edges are sorted ascending, so a node's children within a distance range are contiguous in both arrays.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BKTree":
        """Build a tree from a non-empty array using vectorized insertion, one level at a time."""
        distinct = np.unique(values)
        nodes = [distinct[:1]]
        edges = [np.array([-1])]
        size = 1
        pending = distinct[1:]
        parents = np.zeros(len(distinct) - 1, np.int64)
        while len(pending):
            level = nodes[-1]
            edge_keys = (size - len(level) + parents) * _NUM_DISTANCES + hamming(
                pending, level[parents]
            )
            new_edges, first_indices, parents = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            nodes.append(pending[first_indices])
            edges.append(new_edges)
            size += len(first_indices)
            pending = np.delete(pending, first_indices)
            parents = np.delete(parents, first_indices)
        return cls(np.concatenate(nodes), np.concatenate(edges).astype(np.int32))

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within Hamming distance ``radius`` as two parallel arrays.

        By the triangle inequality, a query at distance d from a node only follows edges in [d - radius, d + radius].
        """
        nodes = np.zeros(len(queries), np.int32)
        matched_queries = [queries[:0]]
        matched_values = [queries[:0]]
        while len(queries):
            values = self.values[nodes]
            distances = hamming(queries, values)
            matched_queries.append(queries[distances <= radius])
            matched_values.append(values[distances <= radius])
            start = self.edges.searchsorted(
                nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            stop = self.edges.searchsorted(
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            )
            fan_out = stop - start
            queries = queries.repeat(fan_out)
            nodes = (
                (stop - fan_out.cumsum()).repeat(fan_out) + np.arange(len(queries))
            ).astype(np.int32)
        return np.concatenate(matched_queries), np.concatenate(matched_values)
