"""Hashes of every stretch of a byte buffer, by numpy and without a loop over bytes.

A polynomial prefix sum over the whole buffer gives the hash of any stretch
``[start, end)`` in constant time: equal bytes give equal hashes wherever they
stand, whatever buffer they are in.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)
#: A random value per byte.
_BYTE = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        with np.errstate(over="ignore"):
            _powers = np.full(size, _BASE, np.uint64)
            _inverses = np.full(size, _INVERSE, np.uint64)
            _powers[0] = _inverses[0] = 1
            np.multiply.accumulate(_powers, out=_powers)
            np.multiply.accumulate(_inverses, out=_inverses)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Stretches:
    """Hashes of stretches of one buffer."""

    def __init__(self, buffer: np.ndarray):
        _grow(len(buffer) + 1)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(_BYTE[buffer] * _powers[: len(buffer)], out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unmixed hashes; the low bits are weak."""
        return (self._sums[ends] - self._sums[starts]) * _inverses[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends))
