"""Longest common subsequences and ungapped extension over arrays of word codes."""

from __future__ import annotations

import numpy as np


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, 64 or more cells of a row at a time.

    One row of the dynamic programme is a number whose clear bits mark the places
    where the row's value rises.
    """
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | (1 << k)
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hits = row & places.get(word, 0)
        row = ((row + hits) | (row - hits)) & full
    return len(a) - row.bit_count()


#: Words left out on either side when an extension goes on after an unequal place.
_SHIFTS = ((0, 0), (0, 1), (1, 0), (0, 2), (2, 0))


def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two sequences stay alike from their start.

    Returns the words taken from each and the number of equal ones. An equal word
    counts one, an unequal or left-out one minus two; the best prefix is taken, then
    the extension goes on past one or two words that only one sequence has.
    """
    taken, other, equal = 0, 0, 0
    while True:
        best = (0, 0, 0, 0)
        for skip, other_skip in _SHIFTS:
            x, y = a[taken + skip :], b[other + other_skip :]
            size = min(len(x), len(y))
            if not size:
                continue
            same = x[:size] == y[:size]
            cost = 2 * (skip + other_skip)
            # No prefix gains more than all equal words.
            if np.count_nonzero(same) - cost <= best[0]:
                continue
            score = (same * 3 - 2).cumsum()
            end = int(score.argmax())
            gain = int(score[end]) - cost
            if gain > best[0]:
                best = (gain, end + 1 + skip, end + 1 + other_skip, int(same[: end + 1].sum()))
        if not best[0]:
            return taken, other, equal
        taken, other, equal = taken + best[1], other + best[2], equal + best[3]
