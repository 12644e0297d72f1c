"""Executor-side helpers for computing pairwise-complete co-moments.

A co-moment matrix has one row per name in ``COMOMENT_FIELDS`` and one column per variable pair
``i <= j``, in ``numpy.triu_indices`` order. Products are centered on each pair's means to avoid
losing precision when values have a large offset. (Chan, Golub and LeVeque, "Updating Formulae and a
Pairwise Algorithm for Computing Sample Variances".)
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

COMOMENT_FIELDS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)


def _compute_comoments(values: np.ndarray) -> np.ndarray:
    """Compute the co-moment matrix of an array with one row per variable and NaN for missing."""
    blocks = []
    for i, variable in enumerate(values):
        paired = np.stack(np.broadcast_arrays(variable, values[i:]))
        is_complete = ~np.isnan(paired).any(axis=0)
        n = is_complete.sum(axis=1)
        paired = np.where(is_complete, paired, np.nan)
        means = np.nansum(paired, axis=2) / np.maximum(n, 1)
        x, y = np.where(is_complete, paired - means[:, :, None], 0)
        products = [np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y))]
        minima = np.fmin.reduce(paired, axis=2)
        maxima = np.fmax.reduce(paired, axis=2)
        blocks.append(np.vstack([n, means, products, minima, maxima]))
    return np.hstack(blocks)


def _merge_comoments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    n = one[0] + other[0]
    delta = other[1:3] - one[1:3]
    weight = other[0] / np.maximum(n, 1)
    products = (
        one[3:6] + other[3:6] + delta[[0, 1, 0]] * (one[0] * weight) * delta[[0, 1, 1]]
    )
    minima = np.fmin(one[6:8], other[6:8])
    maxima = np.fmax(one[8:], other[8:])
    return np.vstack([n, one[1:3] + delta * weight, products, minima, maxima])


def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of doubles to ``i``, ``j`` and ``COMOMENT_FIELDS`` for each observed pair."""
    arrays = (
        np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches
    )
    if (first := next(arrays, None)) is None:
        return
    with np.errstate(invalid="ignore", over="ignore"):
        matrix = reduce(
            _merge_comoments, map(_compute_comoments, arrays), _compute_comoments(first)
        )
    pairs = pa.record_batch(
        [*np.triu_indices(len(first)), *matrix], ["i", "j", *COMOMENT_FIELDS]
    )
    yield pairs.filter(matrix[0] > 0)
