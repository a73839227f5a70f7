"""A keyed permutation of any integer range, without a lookup table (Black and Rogaway, 2002)."""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

from parcelstar.llm.arrays import mix64

ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """Permutes the integers from 0 to ``size - 1``.

    A balanced Feistel network permutes a domain rounded up to a power of 4. Cycle walking
    re-encrypts out-of-range values until they are in range, taking under four passes on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._encipher)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Values must lie between 0 and {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys())

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys()[::-1])

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds, then swap halves so that reversed keys give the inverse."""
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        return right << half_bits | left

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            blake2b(self.key.encode(), digest_size=8 * ROUNDS).digest(), "<u8"
        )
