"""Helpers for rebatching and grouping the Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def chunks(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[pa.Table]:
    """Yield non-empty tables of about `capacity` rows, for efficient merging in bounded memory."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= capacity:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def group_rows(
    table: pa.Table, by: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the distinct keys, the row indices grouped by key, and each group's start offset."""
    indexed = table.select(by).append_column("_row", [np.arange(len(table))])
    groups = indexed.group_by(list(by), use_threads=False).aggregate([("_row", "list")])
    row_indices = groups["_row_list"].combine_chunks()
    return (
        groups.select(by),
        row_indices.flatten().to_numpy(),
        row_indices.offsets.to_numpy()[:-1],
    )
