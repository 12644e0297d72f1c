"""Route vectors to regions for sharding, using the top levels of a vantage-point tree.

The router is fitted on a sample and is small enough to broadcast. Sampling only affects routing:
each region's shells are computed afterwards from all of its vectors, so pruning bounds stay valid.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from cohortrisk.llm.minhash import mix64
from cohortrisk.llm.vantage_tree import distances, distance_lower_bounds


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return mix64(ids.view(np.uint64))


def _to_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``n_dimensions``. Distances may shrink but never grow."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    matrix = np.zeros((len(lengths), n_dimensions))
    in_bounds = columns < n_dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


@dataclass(frozen=True, eq=False)
class ShardRouter:
    """A perfect binary tree rooted at 1, in which node ``n`` has children ``2n`` and ``2n + 1``.

    A vector goes to the right child if its distance exceeds the node's radius. Ties are broken by a
    hash of its id, so that heavily duplicated vectors are still split across regions.
    """

    depth: int
    points: np.ndarray
    radii: np.ndarray
    draws: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, vectors: pa.ListArray, depth: int) -> Self:
        """Fit the router by splitting a sample at the median distance, ``depth`` levels deep."""
        length_counts = np.bincount(vectors.value_lengths().to_numpy(), minlength=1)
        matrix = _to_matrix(vectors, length_counts.argmax())
        hashes = _hash_ids(ids)
        n_nodes = 2**depth
        points = np.zeros((n_nodes, matrix.shape[1]))
        router = cls(depth, points, np.zeros(n_nodes), np.zeros(n_nodes, np.uint64))
        rows_by_node = {1: np.argsort(hashes)}
        for node in range(1, n_nodes):
            rows = rows_by_node.pop(node)
            if len(rows):
                # The last vector is farthest from the parent, and outliers give the best splits.
                points[node] = matrix[rows[-1]]
                dists = distances(matrix[rows], points[node])
                order = np.lexsort((hashes[rows], dists))
                median_idx = order[len(rows) // 2]
                rows = rows[order]
                router.radii[node], router.draws[node] = (
                    dists[median_idx],
                    hashes[rows[len(rows) // 2]],
                )
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.split(
                rows, [len(rows) // 2]
            )
        return router

    def route(
        self, ids: np.ndarray, vectors: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's zero-based region and distances to vantage points on its path."""
        matrix = _to_matrix(vectors, self.points.shape[1])
        hashes = _hash_ids(ids)
        nodes = np.ones(len(ids), np.int32)
        dists = np.empty((self.depth, len(ids)))
        for level in range(self.depth):
            dists[level], radii = (
                distances(matrix, self.points[nodes]),
                self.radii[nodes],
            )
            tie_goes_right = (dists[level] == radii) & (hashes >= self.draws[nodes])
            nodes = 2 * nodes + ((dists[level] > radii) | tie_goes_right)
        return nodes - 2**self.depth, dists.T

    def bounds(self, queries: pa.ListArray, shells: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query (row) to each region (column).

        ``shells`` holds the minimum and maximum distance to the vantage point per region and level.
        """
        matrix = _to_matrix(queries, self.points.shape[1])
        dists = np.column_stack([distances(matrix, point) for point in self.points])
        leaves = np.arange(len(shells)) + len(shells)
        bounds = np.zeros(dists.shape)
        for level in range(self.depth):
            level_dists = dists[:, leaves >> self.depth - level]
            np.maximum(
                bounds,
                distance_lower_bounds(level_dists, *shells[:, level].T),
                out=bounds,
            )
        return bounds
