"""Build a bin packing plan from a length histogram using linear grouping.

1. Sort large lengths into groups of equal cardinality and round them up within each group.
2. Solve a linear programme for the number of bins that use each configuration of rounded sizes.
3. Replace the rounded sizes with the actual lengths.
4. Place small items, and the few left over from rounding the fractional solution, by best fit.

(Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in linear time".)
Identical bins are represented by a single ``BinRun``, so running time and plan size depend on the
capacity and the number of groups, not on the number of items.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 50


class BinRun(NamedTuple):
    """A run of identical bins. ``contents`` lists the (length, item count) pairs in each bin."""

    n_bins: int
    contents: tuple[tuple[int, int], ...]

    @property
    def load(self) -> int:
        return sum(length * n for length, n in self.contents)


def group_lengths(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the [length, count] pairs it represents, longest first."""
    cardinality = -(-sum(counts.values()) // n_groups)
    groups, size, free_slots = defaultdict(Counter), 0, 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            groups[size][length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return {size: deque(map(list, members.items())) for size, members in groups.items()}


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-priced configuration containing each size."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > 0):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            block = slice(start, min(start + size, capacity + 1))
            candidate_value = value[start - size : block.stop - size] + prices[item]
            last_item[block][candidate_value > value[block]] = item
            np.maximum(value[block], candidate_value, out=value[block])
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        configurations[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return configurations


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations, one per row, and the fractional number of bins for each.

    Uses the simplex method with column generation, stopping when no configuration could save more
    than 0.01% of the bins. Every iteration meets the demand exactly, so hitting the pivot limit,
    which guards against cycling, may use extra bins but never drops an item.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    n_bins = inverse @ demand
    candidates = basis.copy()
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        if (candidates @ prices).max() <= 1 + _OPTIMALITY_GAP:
            candidates = _solve_knapsack(sizes, prices, capacity)
        entering = candidates[np.argmax(candidates @ prices)]
        if entering @ prices <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[
            np.argmin((n_bins[eligible] + _TOLERANCE) / direction[eligible])
        ]
        factors = direction / direction[leaving]
        factors[leaving] -= 1 / direction[leaving]
        n_bins = np.maximum(n_bins - factors * n_bins[leaving], 0)
        inverse -= np.outer(factors, inverse[leaving])
        basis[leaving] = entering
    return basis.astype(int), n_bins


def _fill_slots(slots: list[deque[list[int]]], n_bins: int) -> Iterator[BinRun]:
    """Fill each slot of ``n_bins`` bins from its group, consuming the group's items in place."""
    runs = [BinRun(n_bins, ())]
    for members in slots:
        filled = []
        for n_left, contents in runs:
            while n_left and members:
                length, count = members[0]
                n_assigned = min(count, n_left)
                filled.append(BinRun(n_assigned, (*contents, (length, 1))))
                n_left, members[0][1] = n_left - n_assigned, count - n_assigned
                if n_assigned == count:
                    members.popleft()
            filled.append(BinRun(n_left, contents))
        runs = [run for run in filled if run.n_bins]
    return (run for run in runs if run.contents)


def best_fit(
    runs: list[BinRun], counts: Mapping[int, int], capacity: int
) -> list[BinRun]:
    """Add items by best-fit decreasing: each goes in the fullest bin it fits, or in a new bin."""
    runs_by_free_space = [[] for _ in range(capacity + 1)]
    for run in [*runs, BinRun(sum(counts.values()), ())]:
        runs_by_free_space[capacity - run.load].append(run)
    for length, count in sorted(counts.items(), reverse=True):
        free_space = length
        while count:
            while not runs_by_free_space[free_space]:
                free_space += 1
            run = runs_by_free_space[free_space].pop()
            per_bin = min(count, free_space // length)
            n_filled = min(run.n_bins, count // per_bin)
            runs_by_free_space[free_space - per_bin * length].append(
                BinRun(n_filled, (*run.contents, (length, per_bin)))
            )
            if n_filled < run.n_bins:
                runs_by_free_space[free_space].append(
                    BinRun(run.n_bins - n_filled, run.contents)
                )
            count -= n_filled * per_bin
    return [run for bucket in runs_by_free_space[:capacity] for run in bucket]


def plan_bins(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[BinRun]:
    """Pack all items into bins. Lengths up to ``small_fraction`` of the capacity count as small."""
    large = {
        length: n
        for length, n in counts.items()
        if small_fraction < length / capacity < 1
    }
    remaining = Counter(
        {length: n for length, n in counts.items() if length not in large}
    )
    runs = []
    if groups := group_lengths(large, n_groups):
        sizes = np.array(list(groups))
        demand = np.array(
            [sum(n for _, n in members) for members in groups.values()], float
        )
        for configuration, n_bins in zip(
            *optimise_configurations(sizes, demand, capacity)
        ):
            slots = [groups[size] for size in np.repeat(sizes, configuration)]
            runs.extend(_fill_slots(slots, int(round(n_bins, 6))))
        for members in groups.values():
            remaining.update(dict(members))
    return best_fit(runs, remaining, capacity)
