"""Climate statistics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import (
    analogues,
    heat,
    homogenise,
    network_index,
    patterns,
    rainfall,
    rolling,
    seasons,
    trends,
    water,
)
from skyledger.sources import files
from skyledger.sources.tables import (
    read_daily_network,
    read_location_days,
    read_network,
    write_table,
)
from skyledger.sources.workspace import resolve_output_folder


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's monthly temperature with its climate normal and the previous year."""
    return trends.monthly_anomalies(*read_network(spark, data_dir))


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's warming per decade, robust to seasonality and outliers."""
    return trends.warming_trend(*read_network(spark, data_dir))


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly temperature series that is not biased by locations opening and closing."""
    return network_index.network_temperature_index(read_location_days(spark, data_dir))


def temperature_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three leading empirical orthogonal functions of monthly temperature anomalies."""
    loadings, strengths = patterns.temperature_patterns(
        read_location_days(spark, data_dir)
    )
    output = resolve_output_folder(spark, output, "patterns")
    write_table(strengths, files.join(output, "strengths"))
    return write_table(loadings, files.join(output, "loadings"))


def temperature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the months in which a thermometer was likely moved or replaced."""
    days, locations = read_daily_network(spark, data_dir)
    return homogenise.find_shifts(homogenise.build_monthly_series(days), locations)


def homogenised_temperature_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each location's monthly temperatures, adjusted for instrument changes."""
    days, locations = read_daily_network(spark, data_dir)
    adjusted = homogenise.homogenise(homogenise.build_monthly_series(days), locations)
    return write_table(adjusted, resolve_output_folder(spark, output, "homogenised"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days above the location's 90th percentile maximum temperature."""
    return heat.heat_waves(read_location_days(spark, data_dir))


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a location set a record high for that calendar month."""
    return heat.record_highs(read_location_days(spark, data_dir))


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and year-to-date growing degree days for each location."""
    return heat.growing_degree_days(read_location_days(spark, data_dir))


def rolling_30_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day precipitation hours and temperatures per location and day."""
    return rolling.trailing_weather(read_location_days(spark, data_dir))


def annual_rainfall_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's annual rainfall total, wettest days and longest spells."""
    return rainfall.annual_indices(read_location_days(spark, data_dir))


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's 2-, 10- and 50-year return levels for daily rainfall."""
    return rainfall.return_levels(read_location_days(spark, data_dir))


def rainy_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each location's rainy season normally starts and ends, for planting calendars."""
    return seasons.rainy_seasons(read_location_days(spark, data_dir))


def analogue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, find the five earlier days with the most similar network-wide precipitation."""
    return analogues.analogue_days(read_location_days(spark, data_dir))


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each location's three-month water balance against the same season of other years."""
    return water.drought_index(read_location_days(spark, data_dir))


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each location's soil moisture over time to estimate runoff and irrigation demand."""
    return water.soil_water_balance(read_location_days(spark, data_dir))
