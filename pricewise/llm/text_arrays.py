"""Array views of text columns inside Arrow batches.

Texts are handled as one run of UTF-8 bytes with offsets, in blocks of bounded
size, so that NumPy passes stay in cache and memory does not follow the length
of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20)
#: One odd 64-bit value per byte, and odd multipliers for joining hashes.
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1
MULTIPLIERS = _RANDOM.integers(0, 2**63, 16, dtype=np.uint64) * 2 + 1


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and the n + 1 offsets between them.
    A null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return found[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold up to ``most`` bytes, or one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * MULTIPLIERS[14]
    return values ^ (values >> np.uint64(29))


def doubled_hashes(data: np.ndarray, most: int) -> dict[int, np.ndarray]:
    """Hashes of every byte string of length 1, 2, 4 ... up to ``most``, by start."""
    found = {1: BYTE_VALUES[data]}
    length = 1
    while 2 * length <= most:
        half = found[length]
        found[2 * length] = half[:-length] * MULTIPLIERS[length.bit_length()] + half[length:]
        length *= 2
    return found


class Words:
    """Words (runs of bytes other than space and 0x09-0x0D) of texts end to end.

    ``start`` and ``end`` are byte positions, ``text`` the number of the text,
    ``chars`` the length in code points and ``value`` a 64-bit hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data)
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        points = np.zeros(n + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=points[1:])
        self.chars = points[self.end] - points[self.start]
        self.points = points
        self.value = span_values(data, self.start, self.end)


def span_values(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings [start, end), which must not overlap
    and must come in order; an empty string has hash 0."""
    value = np.zeros(len(start), np.uint64)
    size = end - start
    full = np.flatnonzero(size > 0)
    if not len(full):
        return value
    first, size = start[full], size[full]
    base = np.repeat(first - np.concatenate(([0], np.cumsum(size)[:-1])), size)
    where = np.arange(size.sum())
    within = (where + base) - np.repeat(first, size)
    terms = BYTE_VALUES[data[where + base]] * mix(within.astype(np.uint64) * MULTIPLIERS[12] + MULTIPLIERS[13])
    value[full] = np.add.reduceat(mix(terms), np.concatenate(([0], np.cumsum(size)[:-1])))
    return mix(value + size_values(end - start))


def size_values(size: np.ndarray) -> np.ndarray:
    return size.astype(np.uint64) * MULTIPLIERS[11]
