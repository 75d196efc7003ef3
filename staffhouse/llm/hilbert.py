"""Places of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each grid cell along the curve.

    ``cells`` has a row for each point and a column for each dimension, with whole
    numbers from 0 to ``2**bits - 1``; ``bits`` times the dimensions must stay under 64.
    Works from the highest bit down: each level's corner is turned and mirrored so
    that the curve enters it where it left the last one.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for k in range(len(axes)):
            mirrored = (axes[k] & top) > 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axes[k]) & low)
            axes[0] = np.where(mirrored, axes[0] ^ low, axes[0] ^ swapped)
            if k:
                axes[k] = axes[k] ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flips) >> level) & 1)
    return keys
