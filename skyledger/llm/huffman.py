"""A canonical, length-limited Huffman code for token ids.

Codes are assigned in (length, id) order, so the lengths alone define the code. The bit stream is
read most significant bit first. A checkpoint stores the bit offset of every `BLOCK_IDS`-th code,
so blocks can be decoded independently and in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.arrays import offsets, run_starts

BLOCK_IDS = 256

# The longest code must fit in a 32-bit window read from the preceding byte boundary.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code lengths, limited to `max_bits`.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    if not 0 < max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"Cannot code {len(counts)} ids in {max_bits} of {MAX_CODE_BITS} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int32)
    rarest_first = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        items = np.concatenate([counts[rarest_first], packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(counts))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.int32)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[rarest_first[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by non-negative ids and their code lengths."""

    ids: np.ndarray
    lengths: np.ndarray

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ids into a bit stream and its checkpoints. All ids must be in the codebook."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        codes, lengths = (table.take(ids) for table in self._by_id)
        bounds = offsets(lengths)
        starts = bounds[:-1]
        # A code may span two 32-bit words, held in the high and low halves of a 64-bit sum.
        sums = np.add.reduceat(
            codes >> (starts & 31).view(np.uint64), run_starts(starts >> 5)
        )
        words = np.append(sums >> 32, np.uint64(0))
        words[1:] |= sums & 0xFFFFFFFF
        return words.astype(">u4").tobytes()[: -(-bounds[-1] // 8)], starts[::BLOCK_IDS]

    def decode(self, stream: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first `count` ids from the consecutive blocks starting at the checkpoints."""
        if not count:
            return np.zeros(0, np.int32)
        ids, lengths, width = self._by_prefix
        windows = np.ndarray(
            (len(stream),), ">u4", stream + bytes(4), strides=(1,)
        ).astype(np.uint32)
        bit_offsets = np.array(checkpoints, np.int64)
        decoded = np.empty((min(count, BLOCK_IDS), len(bit_offsets)), np.int32)
        for row in decoded:
            window = windows.take(bit_offsets >> 3, mode="clip")
            prefix = (window >> (32 - width - (bit_offsets & 7))) & (2**width - 1)
            row[:] = ids.take(prefix)
            bit_offsets += lengths.take(prefix)
        return decoded.T.ravel()[:count]

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self.ids, self.lengths))
        return self.ids[order].astype(np.int32), self.lengths[order].astype(np.int64)

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables that map each id to its code, left-aligned in 64 bits, and code length."""
        ids, lengths = self._canonical
        codes = np.zeros(int(ids.max()) + 1, np.uint64)
        sizes = np.zeros(int(ids.max()) + 1, "u1")
        codes[ids] = offsets(1 << (32 - lengths))[:-1].astype(np.uint64) << 32
        sizes[ids] = lengths
        return codes, sizes

    @cached_property
    def _by_prefix(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Decoding tables that map each bit pattern to the id and length of its leading code.

        The third element is the pattern width, which equals the longest code length.
        """
        ids, lengths = self._canonical
        spans = 1 << (lengths[-1] - lengths)
        return (
            np.repeat(ids, spans),
            np.repeat(lengths.astype("u1"), spans),
            int(lengths[-1]),
        )
