"""Low-level parser for SAS transport files (XPORT version 5), for use on executors.

A file is a sequence of 80-byte cards: eight header cards, a NAMESTR descriptor for each variable,
an observation header, and then fixed-width records.
"""

import math
import struct

import numpy as np
import pyarrow as pa

_CARD_BYTES = 80
# Zero-based card index of each section header.
_HEADER_CARD_INDEXES = {"MEMBER": 3, "DSCRPTR": 4, "NAMESTR": 7}
# Leading fields of a variable descriptor: type (1 for numeric), size and name.
_NAMESTR_FORMAT = ">H2xH2x8s"
# Lookup table of leading bytes that denote a missing value when the fraction is zero.
_IS_MISSING_CODE = np.isin(np.arange(256), list(b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_ENCODING = "ISO-8859-1"
_TAIL_BYTES = 2**16


def _has_header(content: bytes, name: str, start: int) -> bool:
    return content.startswith(
        f"HEADER RECORD*******{name:<8}HEADER RECORD!!!!!!!".encode(), start
    )


def _parse_header_int(content: bytes, card: int, column: int) -> int:
    digits = content[card * _CARD_BYTES + column : card * _CARD_BYTES + column + 4]
    return int(digits) if digits.isdigit() else -1


def _read_leading_cards(file: pa.NativeFile, n_cards: int) -> bytes:
    return file.read_at(max(0, min(n_cards * _CARD_BYTES, file.size())), 0)


def read_header(file: pa.NativeFile) -> tuple[list[dict], int, str | None]:
    """Parse the header into ``(variables, data_offset, None)``, or ``([], 0, error)`` if invalid."""
    content = _read_leading_cards(file, 8)
    if not _has_header(content, "LIBRARY", 0):
        return [], 0, "not a transport file"
    if file.size() % _CARD_BYTES:
        return [], 0, f"length is not a multiple of {_CARD_BYTES}"
    entry_size = _parse_header_int(content, 3, 74)
    n_variables = _parse_header_int(content, 7, 54)
    obs_card = 8 + math.ceil(n_variables * entry_size / _CARD_BYTES)
    content = _read_leading_cards(file, obs_card + 1)
    headers = (_HEADER_CARD_INDEXES | {"OBS": obs_card}).items()
    has_all_headers = all(
        _has_header(content, name, card * _CARD_BYTES) for name, card in headers
    )
    if (
        not has_all_headers
        or n_variables < 0
        or entry_size < struct.calcsize(_NAMESTR_FORMAT)
    ):
        return [], 0, "incomplete headers"
    variables = []
    for i in range(n_variables):
        type_code, size, name = struct.unpack_from(
            _NAMESTR_FORMAT, content, 8 * _CARD_BYTES + i * entry_size
        )
        name = name.decode(_ENCODING).rstrip(" \0")
        variables.append({"name": name, "numeric": type_code == 1, "size": size})
    return variables, (obs_card + 1) * _CARD_BYTES, None


def record_width(variables: list[dict]) -> int:
    return sum(variable["size"] for variable in variables)


def count_records(file: pa.NativeFile, start: int, width: int) -> int:
    """Count complete records, excluding trailing padding. Reads only the end of the file."""
    end = file.size() - (file.size() - start) % width
    while end > start:
        tail_start = max(start, end - _TAIL_BYTES)
        if unpadded_size := len(
            file.read_at(end - tail_start, tail_start).rstrip(b" ")
        ):
            return (tail_start + unpadded_size - start - 1) // width + 1
        end = tail_start
    return 0


def _ibm_floats(bits: np.ndarray) -> np.ndarray:
    """Decode IBM floats: a sign bit, a 7-bit base-16 exponent and a 56-bit fraction."""
    first_byte = (bits >> 56) & 255
    fraction = bits & (2**56 - 1)
    exponent = 4 * ((first_byte & 127) - 64) - 56
    values = np.ldexp(
        np.where(bits < 0, -fraction, fraction), exponent.astype(np.int32)
    )
    return np.where((fraction == 0) & _IS_MISSING_CODE[first_byte], np.nan, values)


def _cells(
    records: bytes, variables: list[dict]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per record, plus each variable's offset and size."""
    sizes = np.array([variable["size"] for variable in variables])
    return (
        np.frombuffer(records, np.uint8).reshape(-1, sizes.sum()),
        sizes.cumsum() - sizes,
        sizes,
    )


def decode_numbers(
    records: bytes, variables: list[dict], indices: list[int]
) -> np.ndarray:
    """Decode the variables at ``indices`` to a (variables, records) float array, NaN if missing."""
    byte_matrix, offsets, sizes = _cells(records, variables)
    byte_positions = np.arange(8)
    value_bytes = byte_matrix.take(
        offsets[indices, None] + byte_positions, axis=1, mode="clip"
    )
    # Truncated numbers omit their trailing bytes, so zero-pad them to eight bytes.
    value_bytes *= byte_positions < sizes[indices, None]
    return _ibm_floats(value_bytes.view(">i8")[:, :, 0].T.astype(np.int64, order="C"))


def decode_block(
    records: bytes, variables: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into numeric and text arrays, each of shape (variables, records).

    The numeric array is NaN for missing values and text variables. Text padding is stripped.
    """
    byte_matrix, offsets, sizes = _cells(records, variables)
    numbers = decode_numbers(records, variables, list(range(len(variables))))
    texts = np.full(numbers.shape, None)
    for i in (i for i, variable in enumerate(variables) if not variable["numeric"]):
        column = byte_matrix[:, offsets[i] : offsets[i] + sizes[i]]
        texts[i] = [cell.tobytes().decode(_ENCODING).rstrip(" ") for cell in column]
        numbers[i] = np.nan
    return numbers, texts
