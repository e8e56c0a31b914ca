"""Whole text columns as flat NumPy arrays, for vectorised work inside tasks.

An Arrow string column already holds its texts as one run of UTF-8 bytes plus offsets,
so words and shingles of many documents can be hashed at once without a Python object
per word.  Columns are cut into pieces of a bounded number of bytes (a longer text is a
piece of its own), which bounds a task's memory whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.RandomState(7).randint(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[_UPPER] = _BYTES[_UPPER + 32]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class Piece:
    """Consecutive texts: rows ``first`` to ``first + n``, their bytes and their bounds in them."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces; null texts count as empty."""
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + piece_bytes, side="right")) - 1)
        yield Piece(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Prints:
    """Fingerprints of any byte ranges of a run of bytes, from one pass over it.

    A range's fingerprint depends on its bytes alone, not on where it lies, so equal
    ranges of different texts have equal fingerprints.
    """

    _powers = np.ones(1, dtype=np.uint64)
    _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray, lower: bool = False):
        if len(Prints._powers) <= len(data):
            size = max(len(data), PIECE_BYTES) + 1
            ones = np.full(size, _BASE), np.full(size, _INVERSE)
            ones[0][0] = ones[1][0] = 1
            Prints._powers, Prints._inverses = np.cumprod(ones[0]), np.cumprod(ones[1])
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_BYTES if lower else _BYTES)[data] * Prints._powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Prints._inverses[start] + (end - start).astype(np.uint64))


def words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and its text's number in the piece."""
    inside = np.zeros(len(piece.data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[piece.data]
    cut = np.zeros(len(piece.data) + 1, dtype=bool)
    cut[piece.bounds] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(piece.bounds, starts, side="right") - 1
