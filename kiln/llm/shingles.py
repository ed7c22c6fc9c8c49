"""Word-shingle sets of documents and their circulant MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kiln.llm.words import chunks, mix64

_PLACES = (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
           0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text in turn, the sorted distinct hashes of its ``width``-word shingles.

    Letters A to Z count as small.  A text of fewer words gives its whole word
    sequence as one shingle; a text without words, or a null, gives none.
    """
    places = [np.uint64(x) for x in _PLACES[:width]]
    if len(places) < width:
        raise ValueError(f"shingles have at most {len(_PLACES)} words")
    for _, texts in chunks(column, lower=True):
        starts, ends = texts.words()
        hashes = texts.hashes(starts, ends)
        bounds = np.searchsorted(starts, texts.offsets)
        windows = max(len(hashes) - width + 1, 0)
        rolled = np.zeros(windows, dtype=np.uint64)
        for place, factor in enumerate(places):
            rolled += mix64(hashes[place: place + windows] * factor)
        rolled = mix64(rolled)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if last - first >= width:
                yield np.unique(rolled[first: last - width + 1])
            elif last > first:
                few = sum(int(x) for x in mix64(hashes[first:last] * np.array(places[: last - first])))
                yield mix64(np.array([(few + last - first) & ((1 << 64) - 1)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the unsigned 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def circulant_minhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` signature coordinates for each non-empty set.

    A first permutation scatters the shingles over the 32-bit ring.  Coordinate
    ``k`` is the least value that a second permutation, shifted round the ring by
    ``k``, gives any of them: two permutations stand in for ``size`` of them.
    """
    scattered = _permute((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32))
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((len(sets), size), dtype=np.uint32)
    for k in range(size):
        signature[:, k] = np.minimum.reduceat(_permute(scattered - np.uint32(k)), firsts)
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` coordinates; the band's number is part of it."""
    bands = signature.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands))
    for row in range(rows):
        keys = mix64(keys * np.uint64(_PLACES[0]) + signature[:, row::rows].astype(np.uint64))
    return keys
