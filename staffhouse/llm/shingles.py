"""Hashed word shingles of whole texts.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased.
Every function works on one text at a time, so memory follows the longest text
and not the number of documents.
"""

from __future__ import annotations

import numpy as np

# A-Z to a-z, and the other five white-space bytes to a blank.
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else 32 if 9 <= byte <= 13 else byte for byte in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleHasher:
    """Turns a text into the sorted distinct 64-bit hashes of its word shingles."""

    def __init__(self, width: int):
        self.width = width
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        size = max(length, 2 * len(self._powers))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        self._powers = np.cumprod(steps)
        steps[1:] = _BASE_INVERSE
        self._inverses = np.cumprod(steps)

    def word_hashes(self, text: str | None) -> np.ndarray:
        """One hash per word, in order."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_FOLD), np.uint8)
        blank = np.ones(len(data) + 2, bool)
        np.equal(data, 32, out=blank[1:-1])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        if len(data) > len(self._powers):
            self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def __call__(self, text: str | None) -> np.ndarray:
        """Empty for a text without words; a text with fewer words than the width is one shingle."""
        words = self.word_hashes(text)
        if not len(words):
            return words
        width = min(self.width, len(words))
        count = len(words) - width + 1
        rolled = np.full(count, width, np.uint64)
        for offset in range(width):
            rolled = rolled * np.uint64(_BASE) + words[offset : offset + count]
            rolled ^= rolled >> np.uint64(32)
        hashes = np.sort(mix(rolled))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]
