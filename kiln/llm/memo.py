"""A memory of what short strings were worked out to, looked up for many at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from kiln.llm.words import Texts

# Strings remembered by one task before it starts afresh.
REMEMBERED = 500_000


class Memo:
    """Rows of integers for spans of texts; each different span is worked out once.

    ``work_out`` maps a list of strings to one array of integers for each.
    """

    def __init__(self, work_out: Callable[[list[bytes]], list[np.ndarray]]) -> None:
        self._work_out = work_out
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._rows = np.zeros(1 << 16, dtype=np.int32)
        self._bounds = np.zeros(1 << 12, dtype=np.int64)

    def _learn(self, hashes: list[int], spans: list[bytes]) -> None:
        found = self._work_out(spans)
        known, added = len(self._place), np.cumsum([len(x) for x in found])
        used = self._bounds[known]
        while used + added[-1] > len(self._rows):
            self._rows = np.concatenate([self._rows, np.zeros_like(self._rows)])
        while known + len(found) >= len(self._bounds):
            self._bounds = np.concatenate([self._bounds, np.zeros_like(self._bounds)])
        self._rows[used: used + added[-1]] = np.concatenate(found)
        self._bounds[known + 1: known + 1 + len(found)] = used + added
        self._place.update(zip(hashes, range(known, known + len(found)), strict=True))

    def look_up(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows one after another, and the length of each."""
        if not len(starts):
            return self._rows[:0], np.zeros(0, dtype=np.int64)
        hashes, firsts, inverse = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        if len(self._place) > REMEMBERED:
            self._forget()
        places = [self._place.get(x, -1) for x in hashes]
        if new := [i for i, place in enumerate(places) if place < 0]:
            data = texts.data.tobytes()
            spans = [data[a:b] for a, b in zip(starts[firsts[new]].tolist(), ends[firsts[new]].tolist(), strict=True)]
            self._learn([hashes[i] for i in new], spans)
            places = [self._place[x] for x in hashes]
        places = np.array(places)[inverse]
        first, lengths = self._bounds[places], self._bounds[places + 1] - self._bounds[places]
        before = np.cumsum(lengths) - lengths
        return self._rows[np.repeat(first - before, lengths) + np.arange(lengths.sum())], lengths
