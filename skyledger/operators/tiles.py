"""Spatial partitioning that co-locates nearby daily series, with a bounded number per task.

Locations are partitioned into tiles. Each location has one *home* tile and is replicated, as a
candidate *neighbour*, to the tiles within the search radius. A task receives one year of one tile
as a matrix of locations by days, so each reading is shuffled about twice, not once per neighbour.

Dense tiles are split further: home locations and neighbours are each hashed into shards, and every
(home shard, neighbour shard) pair is processed in a separate task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import settings
from skyledger.functions import geo
from skyledger.operators import grid
from skyledger.operators.joins import salted_join

DAYS_IN_YEAR = 366

TASK_KEY = [*grid.CELL_COLUMNS, "home_shard", "neighbour_shard"]

_TILE_SIZE_FACTOR = 6


def assign_tiles(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per site and assigned `TASK_KEY`, with `is_home`, `is_neighbour` and `split`.

    Each ordered (home, neighbour) pair of sites within the radius occurs in exactly one task.
    `split` marks tasks that contain only a subset of each home location's neighbours.
    """
    sites_per_shard = max(
        settings.get_rows_per_task(sites.sparkSession) // DAYS_IN_YEAR, 2
    )
    chord_radius = geo.km_to_chord(radius_km)
    tile_size = _TILE_SIZE_FACTOR * chord_radius
    position = geo.point()
    replicas = grid.explode_nearby_cells(
        sites, position, position, chord_radius, tile_size
    )
    shard_counts = replicas.groupBy(*grid.CELL_COLUMNS).agg(
        F.ceil(F.count("*") / sites_per_shard).alias("shards")
    )
    replicas = salted_join(replicas, shard_counts, grid.CELL_COLUMNS, "location_id")

    is_home_tile = F.array(
        *[F.floor(axis / tile_size) for axis in position]
    ) == F.array(*grid.CELL_COLUMNS)
    site_shard = F.pmod(F.xxhash64("location_id"), F.col("shards"))
    other_shard = F.col("other_shard")
    as_neighbour = F.struct(
        other_shard.alias("home_shard"), site_shard.alias("neighbour_shard")
    )
    as_home = F.struct(
        site_shard.alias("home_shard"), other_shard.alias("neighbour_shard")
    )
    shard_pairs = F.when(
        is_home_tile & (site_shard != other_shard), F.array(as_neighbour, as_home)
    )
    return (
        replicas.withColumn(
            "other_shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        .select("*", F.inline(shard_pairs.otherwise(F.array(as_neighbour))))
        .select(
            *sites.columns,
            *TASK_KEY,
            (is_home_tile & (F.col("home_shard") == site_shard)).alias("is_home"),
            (F.col("neighbour_shard") == site_shard).alias("is_neighbour"),
            (F.col("shards") > 1).alias("split"),
        )
    )


class Tile:
    """One year of a task's readings. `values` is a locations-by-days matrix, NaN where missing."""

    def __init__(self, rows: pa.Table, chord_radius: float):
        self.rows = rows.combine_chunks()
        self.reach = chord_radius
        readings = self.rows["readings"].chunk(0)
        day_indices, values = (
            field.to_numpy() for field in readings.flatten().flatten()
        )
        location_indices = np.repeat(
            np.arange(len(readings)), readings.value_lengths().to_numpy()
        )
        self.values = np.full((len(readings), DAYS_IN_YEAR), np.nan)
        self.values[location_indices, day_indices] = values

    def column(self, name: str) -> np.ndarray:
        """Return a site column as an array aligned with the rows of `values`."""
        return self.rows[name].to_numpy()

    def neighbourhoods(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (home index, neighbour indices) for each home location with neighbours in this task."""
        positions = np.column_stack([self.column(axis) for axis in ("x", "y", "z")])
        candidates = np.flatnonzero(self.column("is_neighbour"))
        for home_index in np.flatnonzero(self.column("is_home")):
            chord_distances = np.linalg.norm(
                positions[candidates] - positions[home_index], axis=1
            )
            neighbours = candidates[
                (chord_distances <= self.reach) & (candidates != home_index)
            ]
            if len(neighbours):
                yield home_index, neighbours


def apply_to_tiles(
    readings: DataFrame,
    tile_assignments: DataFrame,
    radius_km: float,
    kernel: Callable[[Tile], Iterator[dict[str, np.ndarray]]],
    schema: pa.Schema,
) -> DataFrame:
    """Run `kernel` on every tile and year of `readings` (location_id, obs_date, non-null value).

    The kernel yields batches of result rows, each mapping the field names in `schema` to arrays
    of equal length.
    """
    chord_radius = geo.km_to_chord(radius_km)

    def apply_kernel(rows: pa.Table) -> pa.Table:
        batches = list(kernel(Tile(rows, chord_radius)))
        if not batches:
            return schema.empty_table()
        columns = [
            np.concatenate([batch[name] for batch in batches]) for name in schema.names
        ]
        return pa.table(columns, schema=schema)

    reading = F.struct((F.dayofyear("obs_date") - 1).alias("day"), "value")
    series = (
        readings.repartition("location_id")
        .groupBy("location_id", F.year("obs_date").alias("year"))
        .agg(F.collect_list(reading).alias("readings"))
    )
    # Use a fixed partition count because tiles are compute-heavy relative to their size in bytes.
    num_partitions = settings.get_shuffle_partitions(readings.sparkSession)
    return (
        series.join(tile_assignments.hint("merge"), "location_id")
        .repartition(num_partitions, *TASK_KEY, "year")
        .groupBy(*TASK_KEY, "year")
        .applyInArrow(apply_kernel, from_arrow_schema(schema))
    )
