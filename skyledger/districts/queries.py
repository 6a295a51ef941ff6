"""District queries that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.districts import relationships, summaries
from skyledger.sources.csv_files import write_csv_and_reopen
from skyledger.sources.tables import read_network
from skyledger.sources.workspace import resolve_output_folder


def district_radiation_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute radiation exceedance at five thresholds per district and month, for solar siting."""
    return summaries.radiation_exceedance(*read_network(spark, data_dir))


def seasonal_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average evapotranspiration per district over April to August and September to March."""
    return summaries.seasonal_evapotranspiration(*read_network(spark, data_dir))


def hot_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of months averaging above 30 °C per district and year."""
    return summaries.hot_month_share(*read_network(spark, data_dir))


def precipitation_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot precipitation hours to one column per month."""
    return summaries.precipitation_matrix(*read_network(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a cube of aggregates by district, year and month as CSV for a dashboard."""
    cube = summaries.dashboard_cube(*read_network(spark, data_dir))
    return write_csv_and_reopen(cube, resolve_output_folder(spark, output, "dashboard"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the seven measures per district."""
    return relationships.measure_correlations(*read_network(spark, data_dir))


def low_evapotranspiration_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precipitation, sunshine and wind over the lowest evapotranspiration decile."""
    return relationships.low_evapotranspiration_conditions(
        *read_network(spark, data_dir)
    )


def district_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per district and compass sector."""
    return summaries.wind_rose(*read_network(spark, data_dir))
