"""Hashes of all parts of a text at once, from running sums over its bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit number for each byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 17), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits well mixed; a bijection on 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PartHashes:
    """Hashes of parts ``data[start:end]``; equal parts have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def rolling(self, size: int) -> np.ndarray:
        """The hashes of all parts of ``size`` bytes, by their starts."""
        sums = self.sums[size:] - self.sums[:-size]
        return mixed(sums * powers(_INVERSE, len(sums)) + np.uint64(size))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifts = powers(_INVERSE, len(self.sums))[starts]
        return mixed((self.sums[ends] - self.sums[starts]) * shifts + (ends - starts).astype(np.uint64))
