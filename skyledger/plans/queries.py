"""Entry points that run the file jobs on the tables in a data directory.

Each writes under `output`, which defaults to a new directory in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import full_run, prepare, reports, warehouse
from skyledger.sources import files, weather_files
from skyledger.sources.tables import read_network, table_path
from skyledger.sources.workspace import resolve_output_folder
from skyledger.weather.prepared import prepare_weather


def prepare_weather_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three data exchange files: raw observations, locations and prepared weather."""
    output = resolve_output_folder(spark, output, "exchange")
    observations, locations = read_network(spark, data_dir)
    raw_paths = files.join(output, "observations"), files.join(output, "locations")
    weather_files.write_raw(observations, raw_paths[0], keep_order=False)
    weather_files.write_raw(locations, raw_paths[1])
    weather = prepare.prepare_weather(
        spark, *raw_paths, files.join(output, "prepared"), keep_order=False
    )
    return weather.drop("row_no")


def recent_extract_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five-column extract of observations from 2015 onwards."""
    output = resolve_output_folder(spark, output, "recent-extract")
    return prepare.recent_extract(
        spark, *_raw_paths(data_dir), output, input_format="parquet"
    )


def district_monthly_stats_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report precipitation and temperature per district and month, as a table and as sentences."""
    return reports.district_monthly_stats(
        spark, *_prepare_report_input(spark, data_dir, output)
    )


def peak_precipitation_month_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the month with the most precipitation hours across all districts."""
    return reports.peak_precipitation_month(
        spark, *_prepare_report_input(spark, data_dir, output)
    )


def radiation_share_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each calendar month's percentage of observations with radiation above 15 MJ/m^2."""
    return reports.radiation_share(
        spark, *_prepare_report_input(spark, data_dir, output)
    )


def weekly_max_positional_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report maximum temperatures in the three hottest months, bucketed by row position."""
    return reports.weekly_max_positional(
        spark, *_prepare_report_input(spark, data_dir, output, keep_order=True)
    )


def weekly_max_calendar_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report maximum temperatures in the three hottest months by week of the month."""
    output = resolve_output_folder(spark, output, "weekly-max")
    return reports.weekly_max_calendar(
        spark, *_raw_paths(data_dir), output, input_format="parquet", preview=False
    )


def all_reports_restartable_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run preparation and all four reports, resuming any existing run in `output`."""
    output = resolve_output_folder(spark, output, "all-reports")
    return full_run.all_reports(
        spark, *_raw_paths(data_dir), output, input_format="parquet"
    )


def weather_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "weather",
) -> DataFrame:
    """Publish the weather SQL table, reload its latest year and return reconciliation metrics."""
    weather = prepare_weather(*read_network(spark, data_dir))
    warehouse.publish_table(
        weather, table, resolve_output_folder(spark, output, "warehouse")
    )
    for year in warehouse.list_stored_years(spark, table)[-1:]:
        warehouse.overwrite_year(weather, table, year)
    return warehouse.compute_monthly_summary(spark, table)


def _raw_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "observations"), table_path(data_dir, "locations")


def _prepare_report_input(
    spark: SparkSession, data_dir: str, output: str | None, keep_order: bool = False
) -> tuple[str, str]:
    """Write the prepared CSV for a report and return the report's input and output paths."""
    output = resolve_output_folder(spark, output, "report")
    prepared_path = files.join(output, "prepared")
    weather = prepare_weather(*read_network(spark, data_dir))
    weather_files.write_prepared(weather, prepared_path, keep_order=keep_order)
    return prepared_path, files.join(output, "report")
