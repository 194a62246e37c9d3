"""Numpy helpers for hashes and places of stretches within long sequences."""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and of its inverse


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers; different ones stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Hashes:
    """Hashes of any stretch of a sequence of well spread numbers, from running sums modulo 2**64."""

    def __init__(self, sequence: np.ndarray):
        n = len(sequence) + 1
        if len(_powers[0]) < n:
            for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                _powers[k] = np.full(n, base, np.uint64)
                _powers[k][0] = 1
                np.multiply.accumulate(_powers[k], out=_powers[k])
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(sequence * _powers[0][:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _powers[1][start])

    def of_all(self, length: int, n: int) -> np.ndarray:
        """Hashes of all stretches of one length within the first ``n`` numbers."""
        return mixed((self.sums[length:n + 1] - self.sums[:n + 1 - length]) * _powers[1][:n + 1 - length])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of this width."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
