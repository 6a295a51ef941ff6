"""Word shingle sets and their sketches, used by the near-duplicate similarity join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    to_list_array,
    byte_lengths,
    mix64,
    hash_multipliers,
    run_starts,
    slice_by_size,
)
from skyledger.llm.corpus import map_texts, text_bytes

MINWISE_TOKENS = 64
TOKEN_BYTES = 4

_PARITY_BITS = 2048
_MINHASH_MULTIPLIERS = hash_multipliers(MINWISE_TOKENS, seed=2)[:, None]
_WORD_HASH_MULTIPLIER = hash_multipliers(1, seed=3)
_SHINGLE_BATCH_SIZE = 1024
_TEXT_BATCH_BYTES = 2**22


def sketches(docs: DataFrame, width: int, keep: Sequence[str]) -> DataFrame:
    """Compute a sketch of each row's shingle set. For an empty set, `size` is 0 and the rest null.

    - `digest`: a 128-bit hash that identifies the set.
    - `signature`: the MinHash signature, with one token per random permutation of the shingles.
    - `parity`: one bit per hash bucket, set if the bucket contains an odd number of shingles.
    """
    output_schema = "size bigint, digest binary, signature binary, parity binary"
    return map_texts(
        docs,
        text_bytes(),
        partial(_iter_sketch_batches, width=width),
        output_schema,
        keep,
    )


def compute_shingle_sets(docs: DataFrame, width: int, keep: Sequence[str]) -> DataFrame:
    """Return the `keep` columns and each row's `shingles` as distinct 64-bit hashes."""
    kernel = partial(_iter_shingle_batches, width=width)
    return map_texts(docs, text_bytes(), kernel, "shingles array<bigint>", keep)


def min_difference_ratio(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Return a lower bound on each pair's symmetric difference, relative to the maximum allowed.

    A bucket with mismatched parity must contain a shingle found in only one of the sets, so the
    difference is never overestimated. A pair with a ratio above 1 cannot meet `threshold`.
    """
    left_sizes = left["size"].to_numpy()[:, None]
    right_sizes = right["size"].to_numpy()
    right_parity = _get_parity_matrix(right)
    hamming = np.stack(
        [
            np.bitwise_count(parity ^ right_parity).sum(axis=1)
            for parity in _get_parity_matrix(left)
        ]
    )
    lower_bound = np.maximum(hamming, np.abs(left_sizes - right_sizes))
    numerator, denominator = threshold.as_integer_ratio()
    return (
        lower_bound
        * (denominator + numerator)
        / ((left_sizes + right_sizes) * (denominator - numerator) + 0.5)
    )


def _get_parity_matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(
        len(table), -1
    )


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    # On bytes, `lower` only affects A-Z and `split` only splits on ASCII whitespace.
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    window_size = min(width, len(words))
    shingle_hashes = word_hashes[: len(words) - window_size + 1]
    for offset in range(1, window_size):
        shingle_hashes = (
            shingle_hashes * _WORD_HASH_MULTIPLIER
            + word_hashes[offset : offset + len(shingle_hashes)]
        )
    shingle_hashes = np.sort(mix64(shingle_hashes))
    return shingle_hashes[run_starts(shingle_hashes)]


def _iter_sketch_batches(texts: pa.Array, width: int) -> Iterator[dict]:
    rows = [_compute_sketch(_hash_shingles(text.as_py(), width)) for text in texts]
    yield dict(zip(("size", "digest", "signature", "parity"), zip(*rows)))


def _compute_sketch(shingles: np.ndarray) -> tuple:
    if not len(shingles):
        return 0, None, None, None
    starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    min_hashes = [
        (shingles[i : i + _SHINGLE_BATCH_SIZE] * _MINHASH_MULTIPLIERS).min(axis=1)
        for i in starts
    ]
    signature = mix64(np.minimum.reduce(min_hashes)).astype(f"<u{TOKEN_BYTES}")
    bucket_counts = np.bincount(
        shingles.view(np.int64) & (_PARITY_BITS - 1), minlength=_PARITY_BITS
    )
    parity = np.packbits(bucket_counts.astype(np.uint8) & 1)
    return (
        len(shingles),
        xxhash.xxh3_128_digest(shingles),
        signature.tobytes(),
        parity.tobytes(),
    )


def _iter_shingle_batches(texts: pa.Array, width: int) -> Iterator[dict]:
    for chunk in slice_by_size(byte_lengths(texts), _TEXT_BATCH_BYTES):
        shingle_sets = [
            _hash_shingles(text.as_py(), width).view(np.int64) for text in texts[chunk]
        ]
        yield {
            "shingles": to_list_array(
                np.concatenate(shingle_sets), [len(hashes) for hashes in shingle_sets]
            )
        }
