"""Forward-backward algorithm over all segmentations of words into vocabulary pieces.

A word's lattice has a node at every byte boundary and an edge for every piece that occurs in the
word. The computation is vectorised across words: each step of the forward algorithm computes all
nodes at the same offset from the start of their word.

A word too long for one lattice is processed in overlapping windows. The values of the shared nodes
are carried over between windows, so windowing does not change the result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortrisk.errors import InputError
from cohortrisk.llm import tasks

LATTICE_BYTES = 2**17


class PieceTrie:
    """A byte-level trie of vocabulary pieces, with its transitions stored in sorted arrays."""

    def __init__(self, pieces: Sequence[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise InputError("The vocabulary needs a piece for every single byte")
        prefixes = {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        node_ids = {
            prefix: i for i, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        piece_ids = {piece: i for i, piece in enumerate(pieces)}
        self.n_pieces = len(pieces)
        self.longest = max(map(len, pieces))
        # Nodes are numbered breadth-first, so transition n leads to node n + 1.
        self._branches = np.array(
            [node_ids[p[:-1]] << 8 | p[-1] for p in node_ids if p]
        )
        self._pieces = np.array(
            [piece_ids.get(prefix, -1) for prefix in node_ids], np.int32
        )

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield piece matches as arrays with three rows: start offsets, lengths and piece ids.

        A match that starts at byte ``n`` ends at or before ``limits[n]``.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            keys = nodes << 8 | data[starts + length]
            branches = np.searchsorted(self._branches, keys)
            exists = self._branches.take(branches, mode="clip") == keys
            starts = starts[exists]
            nodes = branches[exists] + 1
            length = length + 1
            matches = np.stack(
                [starts, np.full(len(starts), length), self._pieces[nodes]]
            )
            yield matches[:, matches[2] >= 0]
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """The segmentation lattice of a batch of words.

    Probabilities are in log space, with one column per model. For a window of a long word, edges
    that end within the first ``overlap`` bytes are excluded.
    """

    def __init__(
        self, trie: PieceTrie, data: np.ndarray, bounds: np.ndarray, overlap: int = 0
    ):
        word_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        edges = np.hstack(list(trie.occurrences(data, bounds[word_ids + 1])))
        starts, lengths, self.pieces = (
            edges[:, edges[0] + edges[1] > overlap] if overlap else edges
        )
        self.words = word_ids[starts]
        self.sources = starts + self.words
        self.targets = self.sources + lengths
        self.firsts = bounds[:-1] + np.arange(len(bounds) - 1)
        self.lasts = self.firsts + np.diff(bounds)

    def forward(
        self, log_probs: np.ndarray, carry: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total log-probability of all paths to each node.

        ``carry`` initialises the first nodes with values from the previous window.
        """
        totals = np.full((self.lasts[-1] + 1, log_probs.shape[1]), -np.inf)
        if carry is None:
            totals[self.firsts] = 0
        else:
            totals[: len(carry)] = carry
        return self._sweep(totals, log_probs, self.sources, self.targets, self.firsts)

    def backward(
        self, log_probs: np.ndarray, carry: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total log-probability of all paths from each node.

        ``carry`` initialises the last nodes with values from the following window.
        """
        totals = np.full((self.lasts[-1] + 1, log_probs.shape[1]), -np.inf)
        if carry is None:
            totals[self.lasts] = 0
        else:
            totals[-len(carry) :] = carry
        return self._sweep(totals, log_probs, self.targets, self.sources, self.lasts)

    def _sweep(
        self,
        totals: np.ndarray,
        log_probs: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        distances = np.abs(targets - origins[self.words])
        order = np.argsort(distances << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        node_bounds = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        target_nodes = targets[node_bounds[:-1]]
        step_bounds = np.flatnonzero(
            np.diff(distances[order[node_bounds[:-1]]], prepend=-1, append=-1)
        )
        carry_mask = np.logical_or.reduceat(
            np.isfinite(totals[target_nodes, 0]), step_bounds[:-1]
        )
        for (start, end), has_carry in zip(
            pairwise(step_bounds.tolist()), carry_mask.tolist()
        ):
            edges = slice(node_bounds[start], node_bounds[end])
            nodes = target_nodes[start:end]
            path_scores = totals[sources[edges]] + log_probs[pieces[edges]]
            sums = np.logaddexp.reduceat(
                path_scores, node_bounds[start:end] - edges.start
            )
            totals[nodes] = np.logaddexp(totals[nodes], sums) if has_carry else sums
        return totals


def _windows(
    trie: PieceTrie, words: pa.Array, n_bytes: int
) -> Iterator[tuple[slice, list[Callable[[], Lattice]]]]:
    """Yield slices of ``words``, each with one lattice factory per window.

    Only a slice holding a single long word has more than one window.
    """
    data, bounds = tasks.raw_bytes(words)
    n_bytes = max(n_bytes, trie.longest)
    for rows in tasks.iter_bounded_slices(bounds, n_bytes):
        offsets = bounds[rows.start : rows.stop + 1]
        factories = []
        for start in range(offsets[0], offsets[-1], n_bytes):
            overlap = trie.longest - 1 if factories else 0
            window = offsets.clip(start - overlap, start + n_bytes)
            factories.append(
                partial(
                    Lattice,
                    trie,
                    data[window[0] : window[-1]],
                    window - window[0],
                    overlap,
                )
            )
        yield rows, factories


def word_log_likelihoods(
    trie: PieceTrie,
    words: pa.Array,
    log_probs: np.ndarray,
    lattice_bytes: int = LATTICE_BYTES,
) -> np.ndarray:
    """Return the log-likelihood per word (row) and model, marginalised over all segmentations."""
    totals = np.zeros((len(words), log_probs.shape[1]))
    for rows, factories in _windows(trie, words, lattice_bytes):
        carry = None
        for lattice in (factory() for factory in factories):
            forward = lattice.forward(log_probs, carry)
            totals[rows], carry = forward[lattice.lasts], forward[-trie.longest :]
    return totals


def expected_piece_counts(
    trie: PieceTrie,
    words: pa.Array,
    counts: np.ndarray,
    log_probs: np.ndarray,
    lattice_bytes: int = LATTICE_BYTES,
) -> np.ndarray:
    """Return the expected count of each piece under one model, weighting words by ``counts``."""
    piece_counts = np.zeros(trie.n_pieces)
    log_probs = log_probs[:, None]
    for rows, factories in _windows(trie, words, lattice_bytes):
        forward_carries = [None]
        backward_carry = None
        totals = None
        for factory in factories[:-1]:
            forward_carries.append(
                factory()
                .forward(log_probs, forward_carries[-1])[-trie.longest :]
                .copy()
            )
        for lattice in (factory() for factory in reversed(factories)):
            forward = lattice.forward(log_probs, forward_carries.pop())
            backward = lattice.backward(log_probs, backward_carry)
            totals = forward[lattice.lasts] if totals is None else totals
            outside = forward[lattice.sources] + backward[lattice.targets]
            posteriors = np.exp(
                outside + log_probs[lattice.pieces] - totals[lattice.words]
            )[:, 0]
            piece_counts += np.bincount(
                lattice.pieces,
                counts[rows][lattice.words] * posteriors,
                len(piece_counts),
            )
            backward_carry = backward[: trie.longest]
    return piece_counts
