"""A vantage-point tree over one shard of vectors, with batched nearest-neighbour search.

Each node partitions its vectors by their distance from a vantage point. By the triangle
inequality, the gap between a query's distance to the vantage point and a subtree's distance range
is a lower bound on the distance from the query to any vector in that subtree.
(Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces".)
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_SIZE = 64

_ROUNDING_TOLERANCE = 1e-9


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))


def distance_lower_bounds(
    dists: np.ndarray, min_dist: np.ndarray, max_dist: np.ndarray
) -> np.ndarray:
    """Return lower bounds on query-to-shell distances, given ``dists`` to the vantage point."""
    return np.maximum(
        min_dist - dists, dists - max_dist
    ) - _ROUNDING_TOLERANCE * np.maximum(dists, max_dist)


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored in pre-order: vantage point, inner subtree, outer subtree.

    At the first row of each subtree, ``shells`` holds its minimum and maximum distance from the
    parent's vantage point. Nodes are split by position, so duplicates cannot unbalance the tree.
    """

    ids: np.ndarray
    vectors: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        order = np.argsort(ids)
        shells = np.zeros((len(ids), 2))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start <= LEAF_SIZE:
                continue
            # The last vector is farthest from the parent; outliers make the best vantage points.
            order[[start, end - 1]] = order[[end - 1, start]]
            descendants = order[start + 1 : end]
            dists = distances(vectors[descendants], vectors[order[start]])
            descendants[:] = descendants[np.argsort(dists, kind="stable")]
            dists.sort()
            for child_start, child_end in _child_ranges(start, end):
                shells[child_start] = dists[
                    [child_start - start - 1, child_end - start - 2]
                ]
                stack.append((child_start, child_end))
        return cls(ids[order], vectors[order], shells)


class KnnSearch:
    """Finds the ``k`` nearest neighbours of each query in a tree.

    A subtree is pruned if ``relaxation`` times its lower bound exceeds the query's current k-th
    distance. The i-th distance found is then at most ``relaxation`` times the true one, and a
    factor of one gives an exact search. ``max_distances`` sets each query's search radius, and
    unfilled result slots have an infinite distance.
    """

    def __init__(
        self,
        tree: VantageTree,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        max_distances: np.ndarray | float = np.inf,
    ):
        self._tree = tree
        self._queries = queries
        self._relaxation = relaxation
        cutoffs = np.nextafter(np.reshape(max_distances, (-1, 1)), np.inf)
        self.distances = np.full((len(queries), k), cutoffs)
        self.neighbours = np.zeros((len(queries), k), np.int64)
        self.n_compared = 0
        self._visit(0, len(tree.ids), np.arange(len(queries)), np.zeros(len(queries)))
        self.distances[self.distances >= cutoffs] = np.inf

    def _visit(
        self, start: int, end: int, active: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        can_improve = lower_bounds * self._relaxation <= self.distances[active, -1]
        active = active[can_improve]
        lower_bounds = lower_bounds[can_improve]
        if not len(active):
            return
        if end - start <= LEAF_SIZE:
            self._compare(start, end, active)
            return
        self._compare(start, start + 1, active)
        dists = distances(self._queries[active], self._tree.vectors[start])
        inner, outer = _child_ranges(start, end)
        is_inside = dists < self._tree.shells[outer[0], 0]
        # Visit each query's own side first to tighten its pruning threshold for the other side.
        for child, selector in (
            (inner, is_inside),
            (outer, slice(None)),
            (inner, ~is_inside),
        ):
            child_bounds = distance_lower_bounds(dists, *self._tree.shells[child[0]])
            self._visit(
                *child,
                active[selector],
                np.maximum(lower_bounds, child_bounds)[selector]
            )

    def _compare(self, start: int, end: int, active: np.ndarray) -> None:
        """Prefilter vectors with a matrix product, then update the top k using exact distances."""
        queries = self._queries[active]
        vectors = self._tree.vectors[start:end]
        ids = self._tree.ids[start:end]
        self.n_compared += len(queries) * len(vectors)
        sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
            axis=1
        )
        sq_lower_bounds = (
            sq_norm_sums * (1 - _ROUNDING_TOLERANCE) - 2 * queries @ vectors.T
        )
        is_candidate = sq_lower_bounds <= self.distances[active, -1:] ** 2
        has_candidates = is_candidate.any(axis=1)
        if not has_candidates.any():
            return
        active, (rows, columns) = active[has_candidates], np.nonzero(
            is_candidate[has_candidates]
        )
        exact_dists = np.full((len(active), len(ids)), np.inf)
        exact_dists[rows, columns] = distances(
            self._queries[active[rows]], vectors[columns]
        )
        merged_dists = np.hstack([self.distances[active], exact_dists])
        neighbours = np.hstack(
            [self.neighbours[active], np.broadcast_to(ids, exact_dists.shape)]
        )
        top_k = np.lexsort((neighbours, merged_dists))[:, : self.distances.shape[1]]
        self.distances[active] = np.take_along_axis(merged_dists, top_k, axis=1)
        self.neighbours[active] = np.take_along_axis(neighbours, top_k, axis=1)
