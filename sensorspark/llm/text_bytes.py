"""Words of many texts at once, as positions and hashes of their UTF-8 bytes.

A word is a run of bytes other than space and the controls 9 to 13. A-Z counts
as a-z in hashes. Everything is computed with NumPy over a slice of texts, so
no Python string is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = [9, 10, 11, 12, 13, 32]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each bit of a 64-bit value over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, kept between
    slices of a task and extended for longer ones."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)
        self.values = _byte_values()

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up = self._row(_BASE, size)
            self.down = self._row(pow(_BASE, -1, 1 << 64), size)

    @staticmethod
    def _row(base: int, n: int) -> np.ndarray:
        row = np.full(n, base, np.uint64)
        row[0] = 1
        return np.multiply.accumulate(row)


@dataclass
class Words:
    """``starts`` and ``ends`` of all words of a slice; text i has the words
    ``first[i]:first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray
    powers: Powers

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of the given byte ranges."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix((self.sums[ends] - self.sums[starts]) * self.powers.down[starts] + (ends - starts).astype(np.uint64))


def text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each value's offsets; null is empty."""
    column = column.fill_null("") if column.null_count else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(column: pa.Array, powers: Powers) -> Words:
    data, offsets = text_data(column)
    powers.reach(len(data) + 2)
    inside = np.ones(256, bool)
    inside[_SPACES] = False
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    edge = word[1:] != word[:-1]
    # where a text begins inside a run of word bytes, one word ends and another begins
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[word[cuts] & word[cuts + 1]] if len(cuts) else cuts
    marks = np.flatnonzero(edge)
    starts, ends = marks[0::2], marks[1::2]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers.values[data] * powers.up[: len(data)], out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums, powers)
