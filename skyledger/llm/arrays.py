"""NumPy and Arrow helpers for vectorized processing within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two multipliers of the SplitMix64 finalizer.
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_CONSTANTS[0]
    values = (values ^ (values >> 27)) * _MIX_CONSTANTS[1]
    return values ^ (values >> 31)


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 64-bit constants for multiplicative hashing, identical on every machine."""
    return mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed)) | 1


def byte_windows(data: bytes) -> np.ndarray:
    """Return the eight-byte sliding window at each offset as a little-endian integer."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.append(starts[1:], len(values))[: len(starts)] - starts


def add_tallies(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge several `value_counts` results, summing the counts for each value."""
    values, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(values, kind="stable")
    starts = run_starts(values := values[order])
    return values[starts], np.add.reduceat(counts[order], starts)


def groups(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return dict(zip(keys[order[starts]].tolist(), np.split(order, starts[1:])))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each consecutive segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, offsets(lengths)[:-1][lengths > 0], dtype=dtype
    )
    return sums


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`. An oversized item gets its own."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark transfers faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def from_binary_array(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of `to_binary_array` into a flat NumPy array."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to the rows of a float64 matrix."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)
