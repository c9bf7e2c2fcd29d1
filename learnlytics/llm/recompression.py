"""Locally consistent parsing of word sequences by recompression.

A sequence is shortened in rounds. A round first names runs of one symbol, then
pairs: each symbol falls to the left or the right class by a bit of its name,
and a left symbol followed by a right one becomes one new symbol. Names are
64-bit hashes of what they stand for, so equal content has the same name in
every document, without a shared dictionary. Symbols longer than a limit no
longer take part, which keeps all symbols of a level of similar length.

Whether a symbol arises depends on its own words and on a few beside it. That
range of words is tracked, so for any passage it is known which symbols every
other occurrence of the passage must show as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from learnlytics.llm.words import mix

ROUNDS = 7
MOST_WORDS = 5


@dataclass
class Symbols:
    names: np.ndarray
    low: np.ndarray  # the symbol depends on words low .. high-1
    high: np.ndarray


def _join(names, low, high, size, owner, joined):
    """Merge each symbol marked in ``joined`` into the one before it."""
    at = np.flatnonzero(~joined)
    last = np.append(at[1:], len(names)) - 1
    count = last - at
    name = np.where(count > 0, mix(names[at] * np.uint64(3) + names[last] * np.uint64(5) + count.astype(np.uint64)), names[at])
    return name, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.add.reduceat(size, at), owner[at]


def parse(words: np.ndarray, first: np.ndarray, rounds: int = ROUNDS, most: int = MOST_WORDS) -> Symbols:
    """Symbols of all texts after ``rounds``; text k has words first[k] to first[k+1]."""
    n = len(words)
    if not n:
        return Symbols(words, np.zeros(0, np.int32), np.zeros(0, np.int32))
    names, low, size = words, np.arange(n, dtype=np.int32), np.ones(n, np.int32)
    high, owner = low + 1, np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    for step in range(rounds):
        free = size <= most
        beside = (owner[1:] == owner[:-1]) & free[1:] & free[:-1]
        if step == 0:
            # Where a run ends, and that a word is none, shows only in the words beside it.
            same = np.append(False, beside & (names[1:] == names[:-1]))
            low, high = _seen_left(low, owner), _seen_right(high, owner)
            names, low, high, size, owner = _join(names, low, high, size, owner, same)
            free = size <= most
            beside = (owner[1:] == owner[:-1]) & free[1:] & free[:-1]
        left = (names >> np.uint64(step + 7)) & np.uint64(1) == 0
        joined = np.append(False, beside & left[:-1] & ~left[1:])
        alone = free & ~joined & ~np.append(joined[1:], False)
        # A symbol left alone has seen its neighbour: the next one if left, the one before if right.
        see_next, see_last = alone & left, alone & ~left
        new_low = np.where(see_last, np.minimum(low, _seen_left(low, owner)), np.where(see_next, np.minimum(low, np.append(low[1:], low[-1])), low))
        new_high = np.where(see_next, np.maximum(high, _seen_right(high, owner)), np.where(see_last, np.maximum(high, np.append(high[0], high[:-1])), high))
        names, low, high, size, owner = _join(names, new_low, new_high, size, owner, joined)
    return Symbols(names, low, high)


def _seen_left(low: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Lowest word of the symbol before; one before the text at its start."""
    return np.where(np.append(True, owner[1:] != owner[:-1]), low - 1, np.append(0, low[:-1]))


def _seen_right(high: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return np.where(np.append(owner[1:] != owner[:-1], True), high + 1, np.append(high[1:], 0))
