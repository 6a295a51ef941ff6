"""Detect daily temperatures that deviate from the median of nearby locations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact, geo
from skyledger.operators.selection import median
from skyledger.operators.tiles import TASK_KEY, Tile, apply_to_tiles, assign_tiles
from skyledger.sources.workspace import pin
from skyledger.weather.locations import get_valid_locations
from skyledger.weather.observations import DAY_KEY, select_complete_readings

# The standard lapse rate, 0.0065 °C per metre. Temperatures are represented as whole
# microdegrees here, so that a difference exactly equal to the tolerance is not flagged.
_LAPSE_RATE_MICRODEGREES_PER_METRE = 6500.0

_CANDIDATES_SCHEMA = pa.schema(
    {
        "location_id": pa.string(),
        "obs_date": pa.date32(),
        "own": pa.float64(),
        "neighbour_count": pa.int64(),
        "middle": pa.float64(),
        "split": pa.bool_(),
    }
)


def find_neighbour_outliers(
    days: DataFrame,
    locations: DataFrame,
    radius_km: float = 50,
    tolerance: float = 3,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find daily sea-level temperatures more than `tolerance` °C from the neighbour median."""
    limit = round(tolerance * exact.MILLION)
    sites = (
        get_valid_locations(locations)
        .select("location_id", "elevation", *geo.AXES)
        .dropna()
    )
    sites = pin(assign_tiles(sites, radius_km))
    microdegrees = exact.to_millionths(F.col("temperature_2m_mean")).alias("value")
    readings = select_complete_readings(days, "temperature_2m_mean").select(
        *DAY_KEY, microdegrees
    )
    candidates = apply_to_tiles(
        readings,
        sites,
        radius_km,
        partial(_find_outlier_candidates, limit=limit),
        _CANDIDATES_SCHEMA,
    )
    if not sites.filter("split").isEmpty():
        candidates = pin(candidates)
        unsplit_candidates = candidates.filter(~F.col("split")).drop("split")
        split_candidates = candidates.filter("split").select(*DAY_KEY, "own").distinct()
        candidates = unsplit_candidates.unionByName(
            _compute_split_tile_medians(split_candidates, readings, sites, radius_km)
        )

    exceeds_tolerance = F.abs(F.col("own") - F.col("middle")) > limit
    return candidates.filter(
        exceeds_tolerance & (F.col("neighbour_count") >= min_neighbours)
    ).select(
        *DAY_KEY,
        (F.col("own") / exact.MILLION).alias("sea_level_temperature"),
        F.col("neighbour_count").cast("int"),
        (F.col("middle") / exact.MILLION).alias("neighbour_median"),
    )


def _find_outlier_candidates(tile: Tile, limit: int) -> Iterator[dict[str, np.ndarray]]:
    """Yield each site's candidate outlier days with their neighbour medians.

    A day qualifies if at least half of the neighbours differ by more than `limit` in the same
    direction. Every outlier passes this filter; in a split tile it does so in at least one task.
    """
    ids = tile.column("location_id")
    is_split = tile.column("split")[0]
    year_start = np.datetime64(f"{tile.column('year')[0]:04d}-01-01")
    sea_level_values = (
        tile.values
        + _LAPSE_RATE_MICRODEGREES_PER_METRE * tile.column("elevation")[:, None]
    )
    for site, neighbours in tile.neighbourhoods():
        site_values = sea_level_values[site]
        neighbour_values = sea_level_values[neighbours]
        counts = (~np.isnan(neighbour_values)).sum(axis=0)
        deviating_counts = np.maximum(
            (neighbour_values > site_values + limit).sum(axis=0),
            (neighbour_values < site_values - limit).sum(axis=0),
        )
        days = np.flatnonzero((deviating_counts > 0) & (2 * deviating_counts >= counts))
        if len(days):
            sorted_values = np.sort(neighbour_values[:, days], axis=0)
            counts = counts[days]
            median_bounds = np.take_along_axis(
                sorted_values, np.stack([(counts - 1) // 2, counts // 2]), 0
            )
            yield {
                "location_id": np.repeat(ids[[site]], len(days)),
                "obs_date": year_start + days,
                "own": site_values[days],
                "neighbour_count": counts,
                "middle": median_bounds.mean(axis=0),
                "split": np.full(len(days), is_split),
            }


def _compute_split_tile_medians(
    candidates: DataFrame, readings: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the count and exact median over all neighbours for candidates in split tiles."""
    split_sites = sites.filter("split")
    candidate_sites = candidates.join(split_sites.filter("is_home"), "location_id")
    neighbours = readings.join(
        split_sites.filter("is_neighbour"), "location_id"
    ).select(
        *TASK_KEY,
        "obs_date",
        F.col("location_id").alias("neighbour_id"),
        (
            F.col("value") + _LAPSE_RATE_MICRODEGREES_PER_METRE * F.col("elevation")
        ).alias("value"),
        *[F.col(axis).alias(f"other_{axis}") for axis in geo.AXES],
    )
    within_radius = geo.chord_distance(
        geo.point(), geo.point("other_")
    ) <= geo.km_to_chord(radius_km)
    value_counts = pin(
        candidate_sites.join(neighbours.hint("merge"), [*TASK_KEY, "obs_date"])
        .filter(within_radius & (F.col("location_id") != F.col("neighbour_id")))
        .groupBy(*DAY_KEY, "own", "value")
        .agg(F.count("*").alias("weight"))
    )
    neighbour_counts = value_counts.groupBy(*DAY_KEY, "own").agg(
        F.sum("weight").alias("neighbour_count")
    )
    return neighbour_counts.join(median(value_counts, DAY_KEY, "middle"), DAY_KEY)
