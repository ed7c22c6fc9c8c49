"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of characters other than space and the control
characters 9 to 13.  An Arrow column of texts is cut into chunks of whole texts
of about :data:`CHUNK_BYTES`, so temporary arrays stay small however many rows
a batch has; a longer text makes a chunk of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
# Spans of more bytes get a cryptographic hash: among long ones, different spans can be made
# whose sums of byte codes are equal.
SUMMED_BYTES = 250

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """A permutation of the unsigned 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODE = mix64(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` of the hash base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size + 1, base & _MASK, dtype=np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


class Texts:
    """The bytes of some whole texts, with hashes of any span in constant time.

    ``offsets[i]`` and ``offsets[i + 1]`` bound text ``i`` in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        size = 1 << max(20, int(len(data)).bit_length())
        self._power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data] * self._power[: len(data)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal bytes have equal hashes wherever they stand."""
        spans = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        found = mix64(spans + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts > SUMMED_BYTES).tolist():
            digest = hashlib.blake2b(self.data[starts[i]: ends[i]], digest_size=8).digest()
            found[i] = int.from_bytes(digest, "little")
        return found

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that each byte position belongs to."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``inside`` bytes within one text."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        bounds = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[bounds] = inside[bounds]
        last[bounds[1:] - 1] = inside[bounds[1:] - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words, in order."""
        return self.runs(~IS_SPACE[self.data])

    def per_text(self, text: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Rows (or summed ``weights``) of each text, as 64-bit integers."""
        return np.bincount(text, weights, minlength=len(self)).astype(np.int64)


def chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, Texts]]:
    """``(first row, texts)`` for successive runs of rows; a null counts as an empty text.

    With ``lower`` the letters A to Z are made small.
    """
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    # Views of the column's own buffers: a batch of long texts isn't copied as a whole.
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        until = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        until = min(max(until, row + 1), len(column))
        part = data[offsets[row]: offsets[until]]
        yield row, Texts(LOWER[part] if lower else part, offsets[row: until + 1] - offsets[row])
        row = until
