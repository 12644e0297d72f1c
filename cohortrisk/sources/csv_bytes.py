"""Executor-side helpers for finding record boundaries in a byte range of a CSV file.

A line break ends a record unless it is inside quotes, as determined by the parity of the preceding
quotes. An escaped (doubled) quote leaves the parity unchanged. A lone quote in the middle of a field
either closes the field or is a literal, as in ``5" nail``, so it *resets* the parity to even.
"""

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _LINE_FEED = b'",\n'
# Spark's ``from_csv`` ends a record at this character, unless it is quoted.
_PARSER_LINE_END = "\uffff".encode()
_FIELD = re.compile(rb'(?:"[^"]*")+[^,]*|([^,]+)')
_PEEK_BYTES = 2**16
_CHUNK_BYTES = 2**22


def _quote_parities(data: np.ndarray, in_quotes: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of odd-length quote runs, and the parity at the start and after each run.

    ``data`` must consist of complete lines.
    """
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    is_reset = (
        (run_offsets > 0)
        & (data[run_offsets - 1] != _COMMA)
        & (data[run_offsets - 1] != _LINE_FEED)
    )
    n_runs = np.arange(1, len(run_offsets) + 1) + in_quotes
    runs_since_reset = n_runs - np.maximum.accumulate(n_runs * is_reset)
    return run_offsets, np.append(in_quotes, runs_since_reset % 2 == 1)


def _find_record_ends(chunk: bytes, in_quotes: bool) -> tuple[np.ndarray, bool]:
    """Return the offsets of record-ending line feeds, and whether the chunk ends inside quotes."""
    data = np.frombuffer(chunk, np.uint8)
    run_offsets, parities = _quote_parities(data, in_quotes)
    line_feeds = np.flatnonzero(data == _LINE_FEED)
    return line_feeds[~parities[np.searchsorted(run_offsets, line_feeds)]], bool(
        parities[-1]
    )


def _split_records(data: bytes, ends: np.ndarray) -> pa.Array:
    """Split ``data`` at the offsets in ``ends``, dropping those line feeds and any empty records."""
    offsets = np.append(0, np.column_stack([ends, ends + 1]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments.take(2 * np.flatnonzero(np.diff(offsets)[::2])).cast(pa.binary())


def quote_ambiguous_fields(records: pa.Array) -> pa.Array:
    """Quote unquoted fields if any record contains the character ``from_csv`` ends records at."""

    def quote_field(match: re.Match) -> bytes:
        return b'"%b"' % match[1].replace(b'"', b'""') if match[1] else match[0]

    if _PARSER_LINE_END not in records.buffers()[-1].to_pybytes():
        return records
    return pa.array(
        [_FIELD.sub(quote_field, record) for record in records.to_pylist()], pa.binary()
    )


class CsvFile:
    """A byte-range reader for an open CSV file. A range covers the lines that start within it.

    Without ``line_end``, the line separator is detected from the file's first line.
    """

    def __init__(self, file: pa.NativeFile, line_end: str | None):
        self._file, self._size = file, file.size()
        self._first = len(codecs.BOM_UTF8) * self._read(0, 3).startswith(
            codecs.BOM_UTF8
        )
        self._line_end = (
            line_end.encode() if line_end else self._find(rb"\r\n?|\n", 0)[1] or b"\n"
        )

    def parity(self, start: int, end: int) -> tuple[bool, bool]:
        """Return whether a range's quote count since any last reset is odd, and whether it resets."""
        from_unquoted, from_quoted = False, True
        for chunk in self._lines(start, end):
            data = np.frombuffer(chunk, np.uint8)
            transitions = {
                state: _quote_parities(data, state)[1][-1]
                for state in {from_unquoted, from_quoted}
            }
            from_unquoted, from_quoted = bool(transitions[from_unquoted]), bool(
                transitions[from_quoted]
            )
        return from_unquoted, from_unquoted == from_quoted

    def records(self, start: int, end: int, in_quotes: bool) -> Iterator[pa.Array]:
        """Yield the records that start in a range, given whether the range starts inside quotes."""
        in_previous_record, pending = in_quotes, []
        for chunk in self._lines(start, end):
            ends, in_quotes = _find_record_ends(chunk, in_quotes)
            if in_previous_record and len(ends):
                chunk = chunk[ends[0] :]
                ends = ends - ends[0]
                in_previous_record = False
            if len(ends):
                yield _split_records(
                    b"".join([*pending, chunk]), ends + sum(map(len, pending))
                )
                pending = [chunk[ends[-1] + 1 :]]
            elif not in_previous_record:
                pending.append(chunk)
        if in_quotes and not in_previous_record:
            pending += self._rest_of_record(end)
        if any(pending):
            yield pa.array([b"".join(pending)])

    def _rest_of_record(self, start: int) -> Iterator[bytes]:
        in_quotes = True
        for chunk in self._lines(start, self._size, _PEEK_BYTES):
            ends, in_quotes = _find_record_ends(chunk, in_quotes)
            yield chunk[: ends[0]] if len(ends) else chunk
            if len(ends):
                return

    def _lines(
        self, start: int, end: int, chunk_bytes: int = _CHUNK_BYTES
    ) -> Iterator[bytes]:
        """Yield a range in chunks of complete lines, with line separators normalized to LF."""
        start = self._line_start(start)
        end = self._line_start(end)
        while start < end:
            chunk_end = (
                end
                if end - start <= chunk_bytes
                else self._line_start(start + chunk_bytes)
            )
            yield self._read(start, chunk_end).replace(self._line_end, b"\n")
            start = chunk_end

    def _line_start(self, position: int) -> int:
        return (
            self._find(self._line_end[-1:], position - 1)[0]
            if position
            else self._first
        )

    def _find(self, pattern: bytes, start: int) -> tuple[int, bytes]:
        """Return the next match's end offset and bytes, or the file size and ``b""`` if none."""
        for position in range(start, self._size, _PEEK_BYTES):
            match = re.search(pattern, self._read(position, position + _PEEK_BYTES + 1))
            if match and match.start() < _PEEK_BYTES:
                return position + match.end(), match[0]
        return self._size, b""

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(min(end, self._size) - start, start)
