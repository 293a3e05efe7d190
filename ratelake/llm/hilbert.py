"""Places of points along a Hilbert curve, so that near places mean near points."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each row's place along the curve through a grid of 2**bits cells a side.

    Works from the highest bit down: each level of the curve is a reflected and
    turned copy of the one above, which is undone in place before the Gray code of
    the axes' bits gives the place within the level (after Skilling, 2004).
    """
    axes = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(level), (one << np.uint64(level)) - one
        for axis in range(len(axes)):
            high = (axes[axis] >> bit) & one == one
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(high, below, swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(level)) & one == one, (one << np.uint64(level)) - one, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << one) | ((axis >> np.uint64(level)) & one)
    return keys
