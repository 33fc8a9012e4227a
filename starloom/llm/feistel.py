"""A keyed permutation of ``range(size)`` that any task can evaluate without a lookup table.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np

# The multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class FeistelPermutation:
    """An eight-round Feistel network over the smallest even bit width that covers ``range(size)``.

    Out-of-range results are re-encrypted until they fall in range (cycle-walking). At least a
    quarter of all results are in range, so this takes at most four passes on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._keys = np.frombuffer(blake2b(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._keys)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(
        self, values: np.ndarray, round_keys: Iterable[np.uint64]
    ) -> np.ndarray:
        mask = (np.uint64(1) << self._half) - np.uint64(1)
        left, right = values >> self._half, values & mask
        for key in round_keys:
            mixed = right + key
            for multiplier in _MULTIPLIERS:
                mixed = (mixed ^ (mixed >> np.uint64(30))) * multiplier
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (right << self._half) | left
