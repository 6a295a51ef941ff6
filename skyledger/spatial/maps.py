"""Grid interpolation and elevation lapse rates for monthly mean temperatures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.weather.locations import current_locations, get_valid_locations
from skyledger.weather.observations import compute_monthly_temperatures

# Distances from a site to a grid point are clamped to this minimum to cap the site's weight.
_MIN_DISTANCE_KM = 1.0

_MIN_ELEVATIONS = 3


def temperature_grid(
    days: DataFrame,
    locations: DataFrame,
    points_per_degree: int = 4,
    radius_km: float = 50,
) -> DataFrame:
    """Interpolate monthly mean temperatures onto a regular grid.

    Sites within `radius_km` of a grid point are weighted by inverse squared distance.
    """
    weight = F.col("weight")
    weights = compute_grid_weights(
        get_valid_locations(locations), points_per_degree, radius_km
    )
    return (
        compute_monthly_temperatures(days)
        .join(weights.hint("merge"), "location_id")
        .groupBy("latitude", "longitude", "year", "month")
        .agg(
            F.count("*").cast("int").alias("site_count"),
            (F.sum(weight * F.col("mean_temperature")) / F.sum(weight)).alias(
                "temperature"
            ),
        )
    )


def compute_grid_weights(
    sites: DataFrame, points_per_degree: int, radius_km: float
) -> DataFrame:
    """Return (location_id, latitude, longitude, weight) for grid points within each site's radius.

    Points are generated from each site's bounding box, so the full grid is never materialised.
    """
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    half_height = math.degrees(angular_radius) + 1e-9
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    half_width = F.when(F.abs(latitude) + half_height >= 90, 180.0).otherwise(
        F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(latitude)))) + 1e-9
    )
    max_row = 90 * points_per_degree
    num_columns = 360 * points_per_degree
    south = F.greatest(
        F.ceil((latitude - half_height) * points_per_degree), F.lit(-max_row)
    )
    north = F.least(
        F.floor((latitude + half_height) * points_per_degree), F.lit(max_row)
    )
    west = F.ceil((longitude - half_width) * points_per_degree)
    east = F.least(
        F.floor((longitude + half_width) * points_per_degree), west + num_columns - 1
    )
    wrapped_column = (
        F.pmod(F.col("column") + num_columns // 2, F.lit(num_columns))
        - num_columns // 2
    )

    chord_length = geo.chord_distance(geo.point(), geo.unit_vector(latitude, longitude))
    distance_km = F.greatest(geo.chord_to_km(chord_length), F.lit(_MIN_DISTANCE_KM))
    return (
        sites.filter((south <= north) & (west <= east))
        .withColumn("row", F.explode(F.sequence(south, north)))
        .withColumn("column", F.explode(F.sequence(west, east)))
        .withColumn("latitude", F.col("row") / points_per_degree)
        .withColumn("longitude", wrapped_column / points_per_degree)
        .filter(chord_length <= geo.km_to_chord(radius_km))
        .select(
            "location_id", latitude, longitude, F.pow(distance_km, -2).alias("weight")
        )
    )


def fit_lapse_rates(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of mean temperature on elevation for each year and month."""
    elevations = current_locations(locations, "elevation").filter(
        F.col("elevation").isNotNull()
    )
    temperature = F.col("mean_temperature")
    elevation_km = F.col("elevation") / 1000
    return (
        compute_monthly_temperatures(days)
        .join(elevations, "location_id")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("location_count"),
            F.regr_slope(temperature, elevation_km).alias("degrees_per_km"),
            F.regr_intercept(temperature, elevation_km).alias("sea_level_temperature"),
            F.count_distinct("elevation").alias("elevations"),
        )
        .filter(F.col("elevations") >= _MIN_ELEVATIONS)
        .drop("elevations")
    )
