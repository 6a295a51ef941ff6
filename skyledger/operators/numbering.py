"""Consecutive row numbering that avoids the single partition of a global window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.workspace import pin

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_RECORD_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    Rows are numbered within each range partition, then offset by the sizes of the preceding
    partitions. The sort is checkpointed because recomputing it would sample different range bounds.
    """
    # Persist because the sort reads its input twice: to sample the bounds and to shuffle the rows.
    cached = df.select("*").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sorted_df = pin(
            cached.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
        )
    finally:
        cached.unpersist()
    partition_id = F.shiftright("_id", _RECORD_BITS).cast("int")
    local_index = F.col("_id").bitwiseAND(2**_RECORD_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return sorted_df.withColumn(name, offset + local_index).drop("_id")


def is_first_in_partition() -> Column:
    """Return whether a row is the first in its partition, and therefore in its output file."""
    return F.monotonically_increasing_id().bitwiseAND(2**_RECORD_BITS - 1) == 0
