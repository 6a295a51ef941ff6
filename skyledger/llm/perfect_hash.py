"""A minimal perfect hash over one shard of 128-bit keys.

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into a smaller array at the next level. A key's slot is its rank: the number of set bits before its
own. The structure takes about 3.3 bits per key (Limasset et al., "Fast and scalable minimal perfect
hashing", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.arrays import mix64, offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """The concatenated bit arrays of all levels, and the size of each level in bits."""

    words: np.ndarray
    levels: list[int]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build a hash mapping n distinct keys, given as uint64 halves, to slots 0 to n - 1."""
        bit_arrays = [np.zeros(0, bool)]
        while len(high):
            size = -(-_BITS_PER_KEY * len(high) // 64) * 64
            positions = _places(high, low, len(bit_arrays) - 1, size)
            bit_arrays.append(np.bincount(positions, minlength=size) == 1)
            collided = ~bit_arrays[-1][positions]
            high, low = high[collided], low[collided]
            if collided.all() and len(set(zip(high, low))) < len(high):
                raise ValueError("The keys of a perfect hash must be distinct")
        words = np.packbits(np.concatenate(bit_arrays), bitorder="little").view("<u8")
        return cls(words, [len(array) for array in bit_arrays[1:]])

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        start = 0
        for level, size in enumerate(self.levels):
            word, bit = np.divmod(
                start + _places(high[pending], low[pending], level, size), 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending, start = pending[~found], start + size
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        return offsets(np.bitwise_count(self.words))


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(high ^ mix64(low + level)) % size).astype(np.int64)
