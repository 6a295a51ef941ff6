"""Spatial queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.sources.tables import read_daily_network, read_table, write_table
from skyledger.sources.workspace import resolve_output_folder
from skyledger.spatial import gauges, maps, networks, outliers
from skyledger.weather.locations import get_valid_locations


def nearest_locations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each location's nearest neighbours, for use as fallbacks during an outage."""
    return find_nearest_neighbours(
        get_valid_locations(read_table(spark, data_dir, "locations")),
        "location_id",
        count,
    )


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into local networks connected by links of at most 20 km."""
    return networks.location_clusters(read_table(spark, data_dir, "locations"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group prolonged rain across neighbouring locations and consecutive days into systems."""
    return networks.find_rain_systems(*read_daily_network(spark, data_dir))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily temperatures more than 3 °C from the median of the locations within 50 km."""
    return outliers.find_neighbour_outliers(*read_daily_network(spark, data_dir))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily precipitation hours between locations within 50 km of each other."""
    return gauges.neighbour_correlation(*read_daily_network(spark, data_dir))


def gridded_monthly_temperature(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Interpolate monthly temperatures onto a quarter-degree grid and write the result."""
    grid = maps.temperature_grid(*read_daily_network(spark, data_dir))
    return write_table(grid, resolve_output_folder(spark, output, "temperature-grid"))


def elevation_lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's network-wide lapse rate (temperature change with elevation)."""
    return maps.fit_lapse_rates(*read_daily_network(spark, data_dir))
