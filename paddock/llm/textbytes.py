"""Array helpers over the UTF-8 bytes of a text column.

Python workers receive text as Arrow batches. These helpers expose the bytes of a batch as
NumPy arrays, in pieces of bounded size, and hash any span of a piece in constant time, so
the operators that look at every byte or every word never loop over characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; temporary arrays take about 60 times as much memory.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: One random 64-bit value per byte value, the same in every process.
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, data) of a string column; row i is data[offsets[i]:offsets[i + 1]], null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return ends, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def row_groups(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows holding at most `size` bytes together, or one longer row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, rows)
        low = high


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    with np.errstate(over="ignore"):
        x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any span of a byte array, equal for equal bytes wherever they stand."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self._grow(len(data) + 1)
        with np.errstate(over="ignore"):
            self._sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_VALUES[data] * SpanHasher._powers[: len(data)], out=self._sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            size = max(size, PIECE_BYTES + 1)
            with np.errstate(over="ignore"):
                for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                    steps = np.full(size, base, np.uint64)
                    steps[0] = 1
                    setattr(cls, name, np.cumprod(steps))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._sums[ends] - self._sums[starts]) * SpanHasher._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every span of `length` bytes, by start."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        with np.errstate(over="ignore"):
            return mix((self._sums[length:] - self._sums[:count]) * SpanHasher._inverses[:count])

#: Letters, digits and non-ASCII bytes, lower-cased; everything else is a gap between words.
WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8
)


def token_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): runs of True in `inside`, cut at row borders.

    `offsets` bounds the rows; tokens first[i]:first[i + 1] belong to row i.
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)
