"""Suffix arrays by prefix doubling, for texts of a bounded size."""

from __future__ import annotations

import numpy as np

#: So many bytes, and the end of the text, fit in one number.
FIRST = 7


def sort_suffixes(text: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``text`` in the order of their first ``depth`` bytes."""
    return ranked_suffixes(text, depth)[0]


def ranked_suffixes(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in the order of their first ``depth`` bytes, and a rank for each.

    Suffixes that agree in those bytes have the same rank.  Once they are sorted
    by some first bytes, their ranks sort them by twice as many: a suffix goes on with
    the one that starts so many bytes later.  Only those still equal are sorted again.
    """
    n = len(text)
    known = min(FIRST, depth)
    symbols = np.zeros(n + known, np.int64)  # 0 stands for the end, before all bytes
    symbols[:n] = np.frombuffer(text, np.uint8)
    symbols[:n] += 1
    keys = np.zeros(n, np.int64)
    for i in range(known):
        keys = keys * 257 + symbols[i:i + n]
    order = np.argsort(keys)
    ranks = np.zeros(n + depth, np.int64)  # 0 after the end
    places, keys = np.arange(n), keys[order]
    while len(places):
        new = np.ones(len(places), bool)
        new[1:] = keys[1:] != keys[:-1]
        ranks[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))] + 1
        if known == depth:
            break
        places = places[~(new & np.append(new[1:], True))]
        step = min(known, depth - known)
        starts = order[places]
        keys = ranks[starts] << 32 | ranks[starts + step]
        by = np.argsort(keys)
        order[places], keys = starts[by], keys[by]
        known += step
    return order, ranks[order]
