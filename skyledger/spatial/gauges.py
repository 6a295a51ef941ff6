"""Daily rainfall correlation between nearby locations, for finding redundant or faulty gauges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES
from skyledger.operators.moments import (
    PARTIAL_MOMENT_FIELDS,
    correlation,
    merge_moments,
    compute_segment_moments,
)
from skyledger.operators.tiles import Tile, apply_to_tiles, assign_tiles
from skyledger.weather.locations import get_valid_locations
from skyledger.weather.observations import select_complete_readings

_PAIR_FIELDS = {"location_a": pa.string(), "location_b": pa.string()}
_PAIR_YEAR_SCHEMA = pa.schema(
    _PAIR_FIELDS | PARTIAL_MOMENT_FIELDS | {"apart": pa.float64()}
)


def neighbour_correlation(
    days: DataFrame,
    locations: DataFrame,
    radius_km: float = 50,
    min_shared_days: int = 30,
) -> DataFrame:
    """Compute the correlation and mean absolute difference of precipitation hours per site pair.

    Only sites within `radius_km` of each other are paired. Daily values are compared within each
    tile's tasks, so only one row of moments per pair and year is shuffled, not one per pair and day.
    """
    readings = select_complete_readings(days, "precipitation_hours")
    readings = readings.withColumnRenamed("precipitation_hours", "value")
    tiled_sites = assign_tiles(
        get_valid_locations(locations).select("location_id", *AXES), radius_km
    )
    yearly_moments = apply_to_tiles(
        readings,
        tiled_sites,
        radius_km,
        _compute_yearly_pair_moments,
        _PAIR_YEAR_SCHEMA,
    )
    pair_moments = merge_moments(
        yearly_moments, list(_PAIR_FIELDS), F.sum("apart").alias("apart")
    )
    return pair_moments.filter(F.col("pair_count") >= min_shared_days).select(
        *_PAIR_FIELDS,
        F.col("pair_count").cast("int").alias("shared_days"),
        correlation().alias("correlation"),
        F.try_divide("apart", "pair_count").alias("mean_abs_difference"),
    )


def _compute_yearly_pair_moments(tile: Tile) -> Iterator[dict[str, np.ndarray]]:
    """Yield one year's moments over the days each site shares with its higher-ID neighbours."""
    ids = tile.column("location_id")
    for site, neighbours in tile.neighbourhoods():
        paired_neighbours = neighbours[ids[neighbours] > ids[[site]]]
        if len(paired_neighbours):
            days = np.flatnonzero(~np.isnan(tile.values[site]))
            site_values = tile.values[site, days]
            neighbour_values = tile.values[np.ix_(paired_neighbours, days)]
            segment_starts = np.arange(len(paired_neighbours)) * len(days)
            yield {
                "location_a": np.repeat(ids[[site]], len(paired_neighbours)),
                "location_b": ids[paired_neighbours],
                "apart": np.nansum(np.abs(neighbour_values - site_values), axis=1),
                **compute_segment_moments(
                    np.tile(site_values, len(paired_neighbours)),
                    neighbour_values.ravel(),
                    segment_starts,
                ),
            }
