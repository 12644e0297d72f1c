r"""Streaming pre-tokenization of UTF-8 documents into words for byte-level tokenizers.

Words are the matches of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on the few characters around it. Whole blocks of text can therefore
be split with vectorised operations, and a stream needs only a few bytes of lookahead.
"""

import re
import sys
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from cohortrisk.llm.tasks import BLOCK_BYTES, binary_array, raw_bytes

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
CACHE_BYTES = 2**26

_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")
_TWO_CHARS_MAX_BYTES = 8
_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


def _classify_char(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode tables differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, probe_char in ((LETTER, "a"), (NUMBER, "0"), (SPACE, "\t")):
        if len(pre_tokenizer.pre_tokenize_str(probe_char + character)) == 1:
            return char_class
    return OTHER


_ASCII_CLASSES = bytes(
    _classify_char(chr(byte)) if byte < 0x80 else OTHER for byte in range(256)
)


def _utf8_char_widths(lead_bytes: np.ndarray) -> np.ndarray:
    return 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)


def classify_bytes(text: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    padded = bytearray(text) + bytes(3)
    data = np.frombuffer(padded, np.uint8)
    classes = np.frombuffer(padded.translate(_ASCII_CLASSES), np.uint8)
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = _utf8_char_widths(data[lead_idx])
    code_points = data[lead_idx] & (0x7F >> widths)
    for i in (1, 2, 3):
        code_points = np.where(
            widths > i, code_points << 6 | data[lead_idx + i] & 0x3F, code_points
        )
    code_points[
        (code_points > sys.maxunicode) | (code_points >> 11 == 0xD800 >> 11)
    ] = ord("�")
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == 0]
    ).tolist():
        _char_class_cache[code_point] = _classify_char(chr(code_point))
    for i in range(4):
        classes[lead_idx[widths > i] + i] = _char_class_cache[code_points[widths > i]]
    return classes[: len(text)]


def _find_match_spans(
    pattern: re.Pattern, text: bytes, bounds: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the spans of a pattern's matches within each segment delimited by ``bounds``."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        for match in pattern.finditer(text, start, end):
            yield match.span()


def find_word_boundaries(
    text: bytes, ends: np.ndarray, special_re: re.Pattern | None = None
) -> np.ndarray:
    """Return the word boundary offsets in concatenated documents that end at ``ends``.

    A match of ``special_re`` is one word, and the text on each side is split independently.
    """
    segment_bounds = np.unique(np.concatenate([[0], ends, [len(text)]]))
    special_spans = (
        list(_find_match_spans(special_re, text, segment_bounds)) if special_re else []
    )
    segment_bounds = np.union1d(segment_bounds, np.array(special_spans, np.int64))
    is_segment_bound = np.zeros(len(text) + 4, bool)
    is_segment_bound[segment_bounds] = is_segment_bound[len(text) :] = True

    data = np.frombuffer(text, np.uint8)
    classes = classify_bytes(text)
    is_space = classes == SPACE
    is_boundary = is_segment_bound[: len(text) + 1].copy()
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    # Split a whitespace run before its last character if more text follows in the segment.
    space_idx = 1 + np.flatnonzero(is_space[1:] & is_space[:-1])
    space_idx = space_idx[data[space_idx] & 0xC0 != 0x80]
    next_idx = space_idx + _utf8_char_widths(data[space_idx])
    is_boundary[
        space_idx[~is_segment_bound[next_idx] & ~is_space.take(next_idx, mode="clip")]
    ] = True

    for start, end in _find_match_spans(_CONTRACTION, text, segment_bounds):
        if is_boundary[start]:
            is_boundary[start + 1], is_boundary[end] = False, True
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


class StreamingWordSplitter:
    """Splits documents fed in blocks of any size, emitting each word once its end is known."""

    def __init__(self, specials: Sequence[bytes] = ()):
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first))) if specials else None
        )
        self._lookahead = _TWO_CHARS_MAX_BYTES + max(map(len, specials), default=0)
        self._held = b""
        self._n_taken = 0

    @property
    def n_held(self) -> int:
        return len(self._held)

    def feed(self, block: bytes, ends: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the words completed by a block, and how many of them precede each of ``ends``.

        ``ends`` holds the document end offsets within the block.
        """
        text = self._held + block
        ends = np.asarray(ends, np.int64) + len(self._held)
        safe_end = max(0, len(text) - self._lookahead, *ends[-1:])
        bounds = find_word_boundaries(text, ends, self._special)
        bounds = bounds[: np.searchsorted(bounds, safe_end, "right")]
        n_words = np.searchsorted(bounds, ends)
        self._held = text[bounds[-1] :]
        if len(bounds) > 1:
            bounds[0], self._n_taken = self._n_taken, 0
        return binary_array(text, bounds), n_words

    def open_word(self) -> bytes:
        """Return the buffered bytes known to belong to the incomplete word."""
        return self._held[self._n_taken : -self._lookahead]

    def take(self, n_bytes: int) -> None:
        """Consume a prefix of the incomplete word. At least two characters must remain."""
        start = end = self._n_taken + n_bytes
        while start > max(0, end - 3) and self._held[start] & 0xC0 == 0x80:
            start -= 1
        self._held, self._n_taken = self._held[start:], end - start


def blocks(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield the texts as byte blocks for streaming, each with the text end offsets within it."""
    data, offsets = raw_bytes(texts)
    ends = offsets[1:]
    for start in range(0, max(1, len(data)), size):
        n_ends = np.searchsorted(ends, start + size, "right")
        yield data[start : start + size].tobytes(), ends[:n_ends] - start
        ends = ends[n_ends:]


class _GrowableBinaryArray:
    """A binary array that grows in place, to avoid copying an Arrow array on every append."""

    def __init__(self, values: pa.Array):
        self._data = bytearray()
        self._bounds = array("i", [0])
        self.extend(values)

    def extend(self, values: pa.Array) -> None:
        data, offsets = raw_bytes(values)
        self._bounds.frombytes(
            (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        )
        self._data.extend(data.data)

    def view(self) -> pa.BinaryArray:
        """Return a zero-copy view, which must be released before the next ``extend``."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._bounds) - 1, buffers)


class WordCache:
    """An LRU cache for the binary results of an expensive per-word function."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        empty = pa.array([], pa.binary())
        self._words = _GrowableBinaryArray(empty)
        self._values = _GrowableBinaryArray(empty)
        self._ages = np.empty(0, np.int32)

    def look_up(self, words: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct words, and each input word's index into them."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        positions = (
            pc.index_in(self._words.view(), value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        slots = np.full(len(distinct), -1)
        slots[positions[hits]] = hits
        self._ages += 1
        self._ages[hits] = 0

        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._ages) + np.arange(len(misses))
            new_words = distinct.take(misses)
            self._values.extend(self._compute(new_words))
            self._words.extend(new_words)
            self._ages = np.pad(self._ages, (0, len(misses)))
        values = self._values.view().take(slots)
        while self._words.view().nbytes + self._values.view().nbytes > self._max_bytes:
            self._forget_older_half()
        return values, encoded.indices.to_numpy()

    def _forget_older_half(self) -> None:
        recent = np.argsort(self._ages, kind="stable")[: len(self._ages) // 2]
        self._words = _GrowableBinaryArray(self._words.view().take(recent))
        self._values = _GrowableBinaryArray(self._values.view().take(recent))
        self._ages = self._ages[recent]
