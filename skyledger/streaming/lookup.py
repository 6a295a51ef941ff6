"""Joins between micro-batches and static lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from skyledger.sources.workspace import pin
from skyledger.weather.locations import districts


class StaticLookup:
    """A static lookup table whose size is checked once for all micro-batches.

    The table must be stored or pinned and have unique keys. If it is too large to broadcast, it is
    first semi-joined to each batch's keys, so a small batch scans the table without shuffling it.
    """

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        self.table = table
        self.on = list(join_keys)
        self.is_small = fits_broadcast(table)

    def join(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Inner join `df` to the lookup table, dropping unmatched rows."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on)
        batch_keys = broadcast_if_small(df.select(*self.on).distinct())
        lookup_df = pin(self.table.join(batch_keys, self.on, "left_semi"))
        return lookup_join(df, lookup_df, self.on, salt_col)


def build_district_lookup(locations: DataFrame) -> StaticLookup:
    """Build a lookup from a snapshot of each location's current district."""
    return StaticLookup(pin(districts(locations)), ["location_id"])
