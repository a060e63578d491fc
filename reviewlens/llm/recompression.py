"""Names for repeated word sequences by recompression.

A text is a sequence of symbols, at first its words. Each round names runs of one symbol, then
pairs of neighbours: a drawn bit of its name puts every symbol on the left or the right side,
and a left symbol followed by a right one becomes a new symbol. A name depends on nothing but the
words below it, so all tasks give the same names without talking to each other.

Whatever surrounds it, a word sequence is therefore cut up alike inside. Only symbols at its ends
may grow together with their neighbours. For every window of some words this module follows which
symbols are certain, and marks the window by the longest of them.
"""

from __future__ import annotations

import numpy as np

from reviewlens.llm.words import mix

ROUNDS = 3
_PIECE = 1 << 17  # windows marked at a time, so that scratch arrays stay small
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class Symbols:
    """Symbols of one level: names, first words, and the text each belongs to.

    ``low[w]`` and ``high[w]`` say, for a window that starts or ends at word ``w``, where its
    certain symbols start or end.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.names, self.text = words, text
        self.begin = np.arange(len(words) + 1)
        self.holder = self.begin[:-1]  # of each word: its symbol
        self.low = self.high = np.arange(len(words) + 1)

    def _join(self, first: np.ndarray, names: np.ndarray):
        """Go on with the symbols at ``first``, each holding all up to the next."""
        self.names, self.text = names, self.text[first]
        self.begin = np.append(self.begin[:-1][first], self.begin[-1])
        self.holder = np.repeat(np.arange(len(first)), np.diff(self.begin))

    def _after(self, words: np.ndarray) -> np.ndarray:
        """The symbol that starts at each of the given words, or the last one."""
        return self.holder[np.minimum(words, len(self.holder) - 1)]

    def _before(self, words: np.ndarray) -> np.ndarray:
        """The symbol that ends before each of the given words, or the first one."""
        return self.holder[np.maximum(words - 1, 0)]

    def name_runs(self):
        """Join equal neighbours. A window cannot tell where its first and last run end."""
        new = np.ones(len(self.names), bool)
        new[1:] = (self.names[1:] != self.names[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(self.names))).astype(np.uint64)
        names = self.names[first]
        self._join(first, np.where(count > 1, mix(names + count * _PRIME), names))
        self.low = self.begin[self._after(self.low) + 1]
        self.high = self.begin[self._before(self.high)]

    def name_pairs(self, turn: int):
        """Join each left symbol with a right one after it."""
        right = (mix(self.names + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        at = self._after(self.low)
        self.low = np.where(right[at], self.begin[at + 1], self.low)
        at = self._before(self.high)
        self.high = np.where(right[at], self.high, self.begin[at])
        pair = ~right[:-1] & right[1:] & (self.text[1:] == self.text[:-1])
        names = self.names.copy()
        names[:-1][pair] = mix(self.names[:-1][pair] * _PRIME + self.names[1:][pair])
        first = np.ones(len(names), bool)
        first[1:] = ~pair
        first = np.flatnonzero(first)
        self._join(first, names[first])

    def best(self, width: int) -> np.ndarray:
        """For each window of ``width`` words: length and name of its longest certain symbol, or 0."""
        n = self.begin[-1] - width + 1
        low, high = self.low[:n], self.high[width:]
        size = np.minimum(np.diff(self.begin), 63).astype(np.uint64)
        value = size << np.uint64(58) | self.names >> np.uint64(6)
        a, b = self._after(low), self._before(high) + 1
        some = np.flatnonzero(high > low)
        found = np.zeros(n, np.uint64)
        a, b = a[some], b[some]
        top, step = np.zeros(len(some), np.uint64), 1
        # The largest of b - a neighbours is that of two overlapping spans of a power of two.
        while len(some):
            here = np.flatnonzero((b - a >= step) & (b - a < 2 * step))
            top[here] = np.maximum(value[a[here]], value[b[here] - step])
            if 2 * step > width or len(value) <= step:
                break
            value = np.append(np.maximum(value[:-step], value[step:]), value[-step:])
            step *= 2
        found[some] = top
        return found


def _marks(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    symbols = Symbols(words, text)
    found = symbols.best(width)
    symbols.name_runs()
    for turn in range(ROUNDS):
        symbols.name_pairs(turn + 1)
        found = np.maximum(found, symbols.best(width))
    return found


def marks(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """A name for each window of ``width`` neighbouring words, the same for equal windows.

    ``words`` are word hashes, ``text`` the text of each. Neighbouring windows mostly share
    their mark. Windows that reach into the next text have marks without meaning. A mark depends on
    its window alone, so long texts are taken piece by piece.
    """
    pieces = [_marks(words[at:at + _PIECE + width - 1], text[at:at + _PIECE + width - 1], width)
              for at in range(0, len(words) - width + 1, _PIECE)]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)
