"""Shingling, MinHash signatures and odd sketches for estimating Jaccard similarity.

An odd sketch flips one bit per MinHash sample. Samples shared by two documents cancel out when
their sketches are XORed, so the remaining bits estimate the number of differing samples. The
estimate is more accurate when few samples differ, which suits a test for high similarity.
(Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches".)
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SHINGLES_PER_BATCH = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts are compared as sets of shingles of ``shingle_words`` words, and are near duplicates if
    their Jaccard similarity is at least ``threshold``. The LSH bands and the sketch test are each
    sized for a false negative rate of at most ``miss_rate`` for pairs exactly at the threshold.
    The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Needs a word or more, a threshold between 0 and 1, and 64n bits"
            )
        if (1 - self.threshold) ** self.n_samples > self.miss_rate:
            raise ValueError("Too few samples for this threshold and miss rate")

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and width, using the widest bands that fit in ``n_samples``."""
        n_bands, width = 0, 0
        while True:
            min_bands = math.log(self.miss_rate) / math.log1p(
                -(self.threshold ** (width + 1))
            )
            if math.ceil(min_bands) * (width + 1) > self.n_samples:
                return n_bands, width
            n_bands, width = math.ceil(min_bands), width + 1

    @cached_property
    def max_odd_bits(self) -> int:
        """The ``1 - miss_rate`` quantile of sketch Hamming distance for a pair at the threshold.

        The number of differing samples is binomial, and each of them flips two random bits.
        """
        n, p_match = self.n_samples, self.threshold
        odd_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits
        conditional_pmf = (odd_fraction == 0).astype(float)
        pmf = np.zeros(len(odd_fraction))
        for n_diff in range(n + 1):
            log_prob = n_diff * math.log1p(-p_match) + (n - n_diff) * math.log(p_match)
            pmf += math.exp(math.log(math.comb(n, n_diff)) + log_prob) * conditional_pmf
            for _ in range(2):
                cleared = conditional_pmf * odd_fraction
                conditional_pmf = np.roll(cleared, -1) + np.roll(
                    conditional_pmf - cleared, 1
                )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))

    @cached_property
    def _salts(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.n_samples + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and A to Z are lower-cased. A text shorter than
        ``shingle_words`` words produces a single shingle, and a text with no words produces none.
        """
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = hashes[: max(1, len(words) - self.shingle_words + 1)]
        for i in range(1, min(self.shingle_words, len(words))):
            shingles = (shingles ^ shingles >> 32) * _GOLDEN_GAMMA + hashes[
                i : i + len(shingles)
            ]
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature under ``n_samples`` permutations of odd 32-bit integers."""
        values = (shingles >> 32 | 1).astype(np.uint32)
        factors = self._salts.astype(np.uint32)
        signature = np.full(self.n_samples, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH, None] * factors
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature

    def bands_and_sketches(self, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and odd sketch (as 64-bit words) for each row of samples."""
        hashes = mix64(samples + self._salts)
        n_bands, width = self.banding
        bands = hashes[:, : n_bands * width].reshape(-1, n_bands, width).sum(axis=2)
        bits = (hashes % self.sketch_bits).astype(np.int64)
        bits += np.arange(len(samples))[:, None] * self.sketch_bits
        flips = np.bincount(bits.ravel(), minlength=len(samples) * self.sketch_bits)
        sketches = np.packbits(flips & 1).view(np.uint64).reshape(len(samples), -1)
        return bands.view(np.int64), sketches

    def unpack(self, payload: bytes) -> tuple[bytes, np.ndarray]:
        """Split a payload into its odd sketch and the shingle hashes that follow it."""
        n_bytes = self.sketch_bits // 8
        return payload[:n_bytes], np.frombuffer(payload, np.uint64, offset=n_bytes)

    def estimate(self, n_odd_bits: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        if 2 * n_odd_bits >= self.sketch_bits:
            return 0.0
        n_flips = -self.sketch_bits / 2 * math.log1p(-2 * n_odd_bits / self.sketch_bits)
        return max(0.0, 1 - n_flips / (2 * self.n_samples))


class SketchTest:
    """Filter near-duplicate candidates by the Hamming distance between their odd sketches."""

    def __init__(self, similarity: SimilarityConfig, sketches: Sequence[bytes]):
        self._sketches = np.frombuffer(b"".join(sketches), np.uint64).reshape(
            len(sketches), -1
        )
        self._max_odd_bits = similarity.max_odd_bits

    def __call__(self, member: int, others: np.ndarray) -> np.ndarray:
        n_odd_bits = np.bitwise_count(
            self._sketches[others] ^ self._sketches[member]
        ).sum(axis=1)
        return n_odd_bits <= self._max_odd_bits


class SetTest:
    """Filter candidates by the sketch test, then by exact Jaccard similarity of shingle sets."""

    def __init__(self, similarity: SimilarityConfig, payloads: Sequence[bytes]):
        sketches, sets = zip(*map(similarity.unpack, payloads))
        self._sketch_test = SketchTest(similarity, sketches)
        self._sizes = np.array([len(shingles) for shingles in sets])
        distinct, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(distinct), bool)
        self._threshold = similarity.exact_threshold

    def __call__(self, member: int, others: np.ndarray) -> np.ndarray:
        is_similar = self._sketch_test(member, others)
        if is_similar.any():
            is_similar[is_similar] = self._reach_threshold(member, others[is_similar])
        return is_similar

    def _reach_threshold(self, member: int, others: np.ndarray) -> np.ndarray:
        self._marks[self._sets[member]] = True
        in_both = self._marks[
            np.concatenate([self._sets[other] for other in others.tolist()])
        ]
        self._marks[self._sets[member]] = False
        sizes = self._sizes[others]
        intersection = np.add.reduceat(
            in_both, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        union = self._sizes[member] + sizes - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
