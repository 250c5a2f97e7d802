"""Words and texts of Arrow string columns as numpy arrays, for code that runs in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
#: Everything but ASCII white space.
NOT_SPACE = np.array([b not in WHITE_SPACE for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset; a null counts as empty."""
    column = pc.fill_null(column, "") if not pa.types.is_null(column.type) else pa.array([""] * len(column))
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``size`` bytes: first row, end, bytes, offsets."""
    data, offsets = text_buffer(column)
    first, rows = 0, len(column)
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of member bytes within a row, and each row's first word."""
    inside = members[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def power_table(length: int, inverse: bool = False) -> np.ndarray:
    """Powers of a fixed odd number modulo 2**64, or of its inverse, at least ``length`` of them."""
    size = 1 << max(12, int(length).bit_length())
    key = -size if inverse else size
    if key not in _powers:
        base = pow(_MULTIPLIER, -1, 1 << 64) if inverse else _MULTIPLIER
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[key] = np.multiply.accumulate(table)
    return _powers[key]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch of the bytes follows; see :func:`stretch_hashes`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_table(len(data))[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, equal wherever the same bytes stand."""
    return mix((sums[end] - sums[begin]) * power_table(len(sums), inverse=True)[begin] + (end - begin).astype(np.uint64))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest value in every window of ``width`` neighbouring values."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = np.minimum(values[:-shift], values[shift:])
        span += shift
    return values
