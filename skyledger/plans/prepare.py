"""Jobs that denormalize the raw observation and location files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import RejectedInputError
from skyledger.functions.dates import has_year_month
from skyledger.schemas import MEASURES
from skyledger.sources import files, weather_files
from skyledger.sources.csv_files import (
    TRUNCATED_LINE_COLUMN,
    write_csv,
    write_csv_and_reopen,
)
from skyledger.sources.workspace import staged
from skyledger.weather import prepared
from skyledger.weather.observations import filter_with_year_month

# Spark skips names that begin with an underscore, so readers of the output never see these.
QUARANTINE_DIR = "_quarantine"
SHORT_LINES_DIR = "_short_lines"


def prepare_weather(
    spark: SparkSession,
    observations_path: str,
    locations_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    output_format: str = "csv",
    strict: bool = False,
    keep_order: bool = True,
    multiline: bool = False,
    positions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join raw observations to their districts and write the prepared weather data.

    Overwrites existing output. Rows with a known district but no parseable year or month go to
    `_quarantine` under the output path, in the raw schema, so they can be fixed and reprocessed.
    Those truncated before their last measure go to `_short_lines` as the original text. With
    `strict`, either case fails the job before any output is written. Disabling `keep_order` skips
    a sort for CSV output, but positional weeks can then no longer be reproduced from it.
    """
    # Parse numbers last so that malformed values in filtered-out rows cannot fail the job.
    observations = weather_files.read_observations(
        spark, observations_path, input_format, positions, multiline, as_text=True
    )
    locations = weather_files.read_locations(
        spark, locations_path, input_format, multiline
    )
    raw_record = F.struct(*observations.drop("row_no", TRUNCATED_LINE_COLUMN).columns)
    is_complete = F.col(TRUNCATED_LINE_COLUMN).isNull()
    undated = F.when(is_complete & ~has_year_month(F.col("date")), raw_record).alias(
        "undated"
    )
    projected = observations.select(
        "row_no", "location_id", "date", *MEASURES, undated, TRUNCATED_LINE_COLUMN
    )
    # Derive all outputs from this staged join to avoid rescanning the raw file.
    with staged(
        prepared.with_district(projected, locations), "matched-observations"
    ) as matched:
        undated = matched.filter(F.col("undated.location_id").isNotNull()).select(
            "undated.*"
        )
        truncated_lines = matched.filter(~is_complete).select(TRUNCATED_LINE_COLUMN)
        if strict:
            invalid_dates = undated.select("location_id", "date")
            RejectedInputError.raise_if_any(invalid_dates, "gives no year or month")
            RejectedInputError.raise_if_any(truncated_lines, "was cut off")
        weather = prepared.select_prepared_columns(
            filter_with_year_month(matched.filter(is_complete))
        )
        weather = weather_files.parse_weather(weather)
        weather_files.write_prepared(weather, output_path, output_format, keep_order)
        if not strict:
            write_csv(undated, files.join(output_path, QUARANTINE_DIR))
            truncated_lines.write.text(files.join(output_path, SHORT_LINES_DIR))
    return weather_files.read_prepared(spark, output_path, output_format)


def recent_extract(
    spark: SparkSession,
    observations_path: str,
    locations_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    min_year: int = prepared.FIRST_REPORT_YEAR,
) -> DataFrame:
    """Write the five-column extract of recent years as CSV with a header, overwriting any output."""
    weather = read_and_prepare(spark, observations_path, locations_path, input_format)
    return write_csv_and_reopen(prepared.recent_extract(weather, min_year), output_path)


def read_and_prepare(
    spark: SparkSession,
    observations_path: str,
    locations_path: str,
    input_format: str = "csv",
) -> DataFrame:
    """Prepare weather data directly from the raw files, without persisting it.

    There is no quarantine output, so a truncated line with a known district fails the job.
    """
    matched = prepared.with_district(
        weather_files.read_observations(
            spark, observations_path, input_format, as_text=True
        ),
        weather_files.read_locations(spark, locations_path, input_format),
    )
    validated = weather_files.fail_on_truncated_lines(matched, "district")
    return weather_files.parse_weather(
        prepared.select_prepared_columns(filter_with_year_month(validated))
    )
