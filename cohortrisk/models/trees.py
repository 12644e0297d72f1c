"""The array arithmetic that a task does on its share of a classification tree.

A tree is an array of nodes with its root first. A row goes to a node's ``child`` if its bin of the
node's ``feature`` is at most ``cut``, and otherwise to the node after that. A leaf's child is 0.
"""

from typing import NamedTuple, Self

import numpy as np

# A smaller decrease in Gini impurity is rounding noise.
_MIN_GAIN = 1e-15


class Cells(NamedTuple):
    """Rows that fall in the same bins and have the same class, with how many there are of each."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def take(self, positions: np.ndarray) -> Self:
        return Cells(*(values.take(positions, axis=0) for values in self))


class TreeParams(NamedTuple):
    """The rules by which all trees of a forest are grown."""

    n_features: int
    n_bins: int
    n_classes: int
    features_per_split: int
    max_depth: int

    @property
    def node_type(self) -> np.dtype:
        split = [("feature", "<u2"), ("cut", "<u2"), ("child", "<i4")]
        return np.dtype([*split, ("shares", "<f4", (self.n_classes,))])

    @property
    def code_type(self) -> np.dtype:
        """The narrowest type that holds any bin or class number."""
        return np.min_scalar_type(max(self.n_bins, self.n_classes) - 1)

    def candidates(self, n_nodes: int, random: np.random.Generator) -> np.ndarray:
        """The features that each of some nodes may split on."""
        return random.random((n_nodes, self.n_features)).argsort()[
            :, : self.features_per_split
        ]

    def histograms(
        self, cells: Cells, places: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Weights by class, node, candidate and bin. ``places`` numbers each cell's node."""
        shape = (self.n_classes, len(candidates), self.n_bins)
        slots = (cells.labels.astype(np.intp) * len(candidates) + places) * self.n_bins
        starts = np.arange(len(places)) * self.n_features
        bins = (
            cells.bins.take(starts + features.take(places)) for features in candidates.T
        )
        sums = (np.bincount(slots + own, cells.weights, np.prod(shape)) for own in bins)
        return np.stack([own.reshape(shape) for own in sums], axis=2, dtype=float)

    def split(
        self,
        tree: np.ndarray,
        leaves: np.ndarray,
        candidates: np.ndarray,
        histograms: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Give each of ``leaves`` its best split, if any gains; also sums the gains by feature."""
        below = histograms.cumsum(axis=3)
        totals = below[:, :, 0, -1]
        above = totals[:, :, None, None] - below
        purities = (_purity(below) + _purity(above)).reshape(len(leaves), -1)
        gains = purities.max(axis=1) - _purity(totals)
        [useful] = np.nonzero(gains > _MIN_GAIN * totals.sum(axis=0))
        chosen, cuts = np.divmod(purities.argmax(axis=1)[useful], self.n_bins)
        features = candidates[useful, chosen]
        parents = leaves[useful]
        sides = np.stack(
            [side[:, useful, chosen, cuts] for side in (below, above)], axis=2
        )

        grown = concat_nodes([tree, np.zeros(2 * len(useful), tree.dtype)])
        grown["shares"][leaves] = _shares(totals)
        grown["shares"][len(tree) :] = _shares(sides.reshape(self.n_classes, -1))
        grown["feature"][parents], grown["cut"][parents] = features, cuts
        grown["child"][parents] = np.arange(len(tree), len(grown), 2)
        return grown, np.bincount(features, gains[useful], self.n_features).astype(
            float
        )

    def finish(
        self, cells: Cells, depth: int, random: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """The whole branch below a node at ``depth`` that holds these cells, and its gains."""
        tree = np.zeros(1, self.node_type)
        gains = np.zeros(self.n_features)
        tree["shares"] = _shares(
            np.bincount(cells.labels, cells.weights, self.n_classes)
        )
        leaves = np.zeros(1, np.intp)
        places = np.zeros(len(cells.labels), np.intp)
        while len(leaves) and depth < self.max_depth:
            candidates = self.candidates(len(leaves), random)
            n_before = len(tree)
            histograms = self.histograms(cells, places, candidates)
            tree, gained = self.split(tree, leaves, candidates, histograms)
            reached = _step_to_children(
                tree[leaves], places, cells.bins, np.arange(len(places))
            )
            leaves = n_before + np.flatnonzero(is_impure(tree[n_before:]))
            cells, places = select_cells_in_leaves(cells, reached, leaves, len(tree))
            gains, depth = gains + gained, depth + 1
        return tree, gains


def _purity(weights: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", weights, weights) / np.maximum(
        weights.sum(axis=0), 1
    )


def _shares(weights: np.ndarray) -> np.ndarray:
    return (weights / np.maximum(weights.sum(axis=0), 1)).T


def _step_to_children(
    tree: np.ndarray, nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    own = bins.take(rows * bins.shape[1] + tree["feature"][nodes])
    children = tree["child"][nodes].astype(np.intp)
    return children + ((own > tree["cut"][nodes]) & (children > 0))


def concat_nodes(parts: list[np.ndarray]) -> np.ndarray:
    """Arrays of nodes end to end. As bytes they are copied many times faster than as records."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def is_impure(nodes: np.ndarray) -> np.ndarray:
    """Whether each node holds more than one class."""
    return np.count_nonzero(nodes["shares"], axis=1) > 1


def find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf that each row of bins ends in."""
    rows = np.arange(len(bins))
    nodes = np.zeros(len(bins), np.intp)
    reached = nodes.copy()
    is_inner = tree["child"] > 0
    while len(moving := np.flatnonzero(is_inner.take(nodes))):
        if len(moving) < len(rows):
            rows = rows.take(moving)
            nodes = nodes.take(moving)
        reached[rows] = nodes = _step_to_children(tree, nodes, bins, rows)
    return reached


def select_cells_in_leaves(
    cells: Cells, reached: np.ndarray, leaves: np.ndarray, n_nodes: int
) -> tuple[Cells, np.ndarray]:
    """The cells that have ``reached`` one of ``leaves``, and that leaf's place among them."""
    numbers = np.full(n_nodes, -1)
    numbers[leaves] = np.arange(len(leaves))
    places = numbers.take(reached)
    kept = np.flatnonzero(places >= 0)
    return (
        (cells, places)
        if len(kept) == len(places)
        else (cells.take(kept), places.take(kept))
    )
