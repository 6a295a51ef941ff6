"""Quartile bucket digests: short locality-sensitive fingerprints that are robust to text edits.

Byte triplets from a sliding window are hashed into 256 buckets, and the digest records the
quartile of each bucket's count. The method follows Oliver, Cheng and Chen, "TLSH - a locality
sensitive hash" (2013), but the hashes and layout differ, so digests are not compatible with TLSH.

| Hex digits | Content                                                       |
| ---------- | ------------------------------------------------------------- |
| 1-4        | checksum of the text                                          |
| 5-6        | length in bytes, encoded as round(8 * log2(1 + length))       |
| 7, 8       | quartile ratios Q1/Q3 and Q2/Q3, scaled to 0-15               |
| 9-72       | high bit of each bucket's quartile index (0 to 3)             |
| 73-136     | low bit of each bucket's quartile index                       |
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import hash_multipliers, byte_windows

BUCKETS = 256

# Unrelated texts of equal length differ by about 400, so distances above this cap are uninformative.
MAX_DIFFERENCE = 512

# A triplet is the last byte of a five-byte window and any two of the four before it.
_TRIPLET_MASKS = np.array(
    [
        [sum(0xFF << 8 * offset for offset in (*pair, 4))]
        for pair in combinations(range(4), 2)
    ],
    np.uint64,
)
_HASH_MULTIPLIERS = hash_multipliers(len(_TRIPLET_MASKS), seed=1)[:, None]
_WINDOWS_PER_BATCH = 2048

_HEADER_DIGITS = 8
_PLANE_DIGITS = BUCKETS // 4


def fingerprint(text: Column | str = "text") -> Column:
    """Compute the digest of a text as a hex string.

    There is no minimum text length or complexity. Null is treated as empty text.
    """

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"")
                for value in texts.cast("binary")
            ],
            "string",
        )

    return digests(text)


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two fingerprints (0 to `MAX_DIFFERENCE`); null if either is null.

    Each bucket adds the absolute difference of its quartile indices, with a difference of 3 doubled.
    The length and each quartile ratio add 1 for a difference of 1, or 6 times any larger difference.
    A checksum mismatch adds 1.
    """

    def parse_field(start: int, digits: int) -> list[Column]:
        parts = (F.substring(side, start + 1, digits) for side in (left, right))
        return [F.conv(part, 16, 10).cast("bigint") for part in parts]

    left_value, right_value = parse_field(0, 4)
    total = (left_value != right_value).cast("int")
    for left_value, right_value in (
        parse_field(4, 2),
        parse_field(6, 1),
        parse_field(7, 1),
    ):
        delta = F.abs(left_value - right_value)
        total += F.when(delta > 1, 6 * delta).otherwise(delta)
    for start in range(_HEADER_DIGITS, _HEADER_DIGITS + _PLANE_DIGITS, 8):
        highs = parse_field(start, 8)
        lows = parse_field(start + _PLANE_DIGITS, 8)
        high_diff = highs[0].bitwiseXOR(highs[1])
        low_diff = lows[0].bitwiseXOR(lows[1])
        # Where both bits differ, the quartiles are either 0 and 3, or 1 and 2.
        both_diff = high_diff.bitwiseAND(low_diff)
        middle_pairs = both_diff.bitwiseAND(highs[0].bitwiseXOR(lows[0]))
        total += 2 * F.bit_count(high_diff) + F.bit_count(low_diff)
        total += 3 * F.bit_count(both_diff) - 5 * F.bit_count(middle_pairs)
    both_not_null = F.isnotnull(left) & F.isnotnull(right)
    return F.when(both_not_null, F.least(total, F.lit(MAX_DIFFERENCE))).cast("int")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity score from 0 (unrelated) to 1 (identical fingerprints)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def _compute_fingerprint(text: bytes) -> str:
    counts = _bucket_counts(text)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    quartile_indices = np.searchsorted(quartiles, counts)
    q1_ratio, q2_ratio = (15 * quartiles[:2] // max(quartiles[2], 1)).tolist()
    checksum = (zlib.crc32(text) & 0xFFFF).to_bytes(2)
    header = checksum + bytes(
        [round(8 * math.log2(1 + len(text))), q1_ratio << 4 | q2_ratio]
    )
    return (
        header + np.packbits([quartile_indices >> 1, quartile_indices & 1]).tobytes()
    ).hex()


def _bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per bucket, left-padding with zeros so the first byte has a full window."""
    windows = byte_windows(bytes(4) + text)[: len(text)]
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        hashed = windows[start : start + _WINDOWS_PER_BATCH].copy() & _TRIPLET_MASKS
        hashed *= _HASH_MULTIPLIERS
        hashed >>= 56
        counts += np.bincount(hashed.view(np.int64).ravel(), minlength=BUCKETS)
    return counts
