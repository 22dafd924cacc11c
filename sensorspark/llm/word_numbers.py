"""Token ids of whole texts from the ids of their distinct words.

Natural text repeats its words, and a byte pair encoder treats each word on
its own. So texts are cut at spaces, every distinct word is encoded once per
task, and the ids of a text are gathered with NumPy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np

_BEFORE_WORD = re.compile(r" (?=\S)")


class WordNumbers(dict):
    """Numbers words in order of first appearance.

    A word is the text between two spaces and stands for itself with the space
    before it. The first word of a text has no such space and is kept as a
    1-tuple. In runs of white space a cut is only right at the last space; the
    words that show such a run, empty ones and those that begin with white
    space, are listed in ``loose``.
    """

    def __init__(self) -> None:
        super().__init__()
        self.loose: list[int] = []

    def __missing__(self, word: str | tuple[str]) -> int:
        number = self[word] = len(self)
        if word.__class__ is str and (not word or word[0].isspace()):
            self.loose.append(number)
        return number

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and how many words each text has."""
        numbers, counts = self._number([t.split(" ") for t in texts])
        if self.loose:
            text = np.repeat(np.arange(len(texts)), counts)
            again = set(text[np.isin(numbers, self.loose)].tolist())
            if again:
                cut = [_BEFORE_WORD.split(t) if i in again else t.split(" ") for i, t in enumerate(texts)]
                numbers, counts = self._number(cut)
        return numbers, counts

    def _number(self, cut: list[list]) -> tuple[np.ndarray, np.ndarray]:
        for words in cut:
            words[0] = (words[0],)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int32, int(counts.sum())), counts

    def since(self, number: int) -> list[str]:
        """The words from ``number`` on, with the space that belongs to them."""
        return [" " + w if w.__class__ is str else w[0] for w in islice(self, number, None)]


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates the ranges ``pool[start:start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


class TextEncoder:
    """Ids of whole texts; ``encode`` maps a list of words to lists of ids.

    At most about ``keep`` distinct words are remembered, so a task's memory
    doesn't grow with its input; the rest is encoded again when it comes up.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], keep: int = 400_000):
        self.encode, self.keep = encode, keep
        self._reset()

    def _reset(self) -> None:
        self.words = WordNumbers()
        self.pool = np.zeros(0, np.int32)
        self.lengths = self.starts = np.zeros(0, np.int64)

    def ids(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        if not texts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.words) > self.keep:
            self._reset()
        known = len(self.lengths)
        numbers, counts = self.words.of(texts)
        if len(self.words) > known:
            new = self.encode(self.words.since(known))
            lengths = np.fromiter(map(len, new), np.int64, len(new))
            flat = np.fromiter(chain.from_iterable(new), np.int32, int(lengths.sum()))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.pool = np.concatenate([self.pool, flat])
        lengths = self.lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.concatenate([[0], np.cumsum(counts)])
        return gather(self.pool, self.starts[numbers], lengths), np.diff(ends[at])
