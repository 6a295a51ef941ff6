"""A 3D grid index over the unit sphere that turns distance searches into equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import Point

CELL_COLUMNS = ["cell_x", "cell_y", "cell_z"]


def with_cell(df: DataFrame, position: Point, cell_size: Column | float) -> DataFrame:
    """Add the `CELL_COLUMNS` of the grid cell that contains `position`."""
    return df.withColumns(
        {name: F.floor(axis / cell_size) for name, axis in zip(CELL_COLUMNS, position)}
    )


def explode_nearby_cells(
    df: DataFrame,
    low: Point,
    high: Point,
    radius: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Explode each row into one row per cell within `radius`, per axis, of the box `low` to `high`.

    If cells are at least as wide as the box plus twice the radius, each row yields at most eight.
    """
    for name, axis_min, axis_max in zip(CELL_COLUMNS, low, high):
        cell_range = F.sequence(
            F.floor((axis_min - radius) / cell_size),
            F.floor((axis_max + radius) / cell_size),
        )
        df = df.withColumn(name, F.explode(cell_range))
    return df
