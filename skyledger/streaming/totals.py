"""Incremental updates to stored aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from skyledger.sources.stored import KeyedTable


def upsert_aggregates(
    table: KeyedTable,
    batch_aggregates: DataFrame,
    batch: int,
    **merge_funcs: Callable[[str], Column],
) -> None:
    """Merge a batch's aggregates into `table`, using the given merge function for each column.

    `batch_aggregates` must have one row per key. Keys absent from the batch are not rewritten.
    """
    stored_df = table.read(matching=batch_aggregates.select(*table.key))
    agg_exprs = [
        merge_func(name).alias(name) for name, merge_func in merge_funcs.items()
    ]
    table.upsert(
        batch_aggregates.unionByName(stored_df).groupBy(*table.key).agg(*agg_exprs),
        batch,
    )
