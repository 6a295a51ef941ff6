"""Jobs that generate report files from stored weather data. Each returns its report rows.

Prepared records that are truncated or missing a district, year or month are excluded from all
reports. They go to `_quarantine` under the output path or, with `strict`, fail the job before it
writes any output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import RejectedInputError
from skyledger.functions.text import two_decimals
from skyledger.operators.counting import observe_count
from skyledger.plans.prepare import QUARANTINE_DIR, read_and_prepare
from skyledger.reports import precipitation, radiation, temperature
from skyledger.sources import files, weather_files
from skyledger.sources.csv_files import write_csv
from skyledger.sources.workspace import pin
from skyledger.weather.prepared import FIRST_REPORT_YEAR


def district_monthly_stats(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    min_year: int = FIRST_REPORT_YEAR,
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Report precipitation and temperature per district and month, as a table and as sentences.

    Writes CSV with a header to `raw` and text to `sentences`, both sorted lexicographically by
    `district,year,month`, so month 10 comes before month 2. Fails if the output directory exists,
    unless `overwrite` is set.
    """
    _check_output_path(spark, output_path, overwrite)
    with _read_with_quarantine(
        spark, input_path, input_format, output_path, strict
    ) as weather:
        stats = precipitation.district_monthly_stats(weather, min_year)
        stats = pin(stats.orderBy(F.concat_ws(",", "district", "year", "month")))
        double_cols = [name for name, dtype in stats.dtypes if dtype == "double"]
        formatted_cols = {name: two_decimals(F.col(name)) for name in double_cols}
        write_csv(
            stats.withColumns(formatted_cols).drop("sentence"),
            files.join(output_path, "raw"),
        )
        sentences = stats.select("sentence").dropna()
        sentences.write.mode("overwrite").text(files.join(output_path, "sentences"))
    return stats


def peak_precipitation_month(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Report the wettest month on record as one line: a sentence, a tab and the total.

    Fails if the output directory exists, unless `overwrite` is set.
    """
    _check_output_path(spark, output_path, overwrite)
    with _read_with_quarantine(
        spark, input_path, input_format, output_path, strict
    ) as weather:
        peak = pin(precipitation.peak_precipitation_month(weather))
        line = F.concat_ws(
            "\t", "sentence", F.col("total_precipitation").cast("string")
        )
        peak.select(line).write.mode("overwrite").text(output_path)
    return peak


def radiation_share(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    threshold: float = radiation.HIGH_RADIATION_THRESHOLD,
    preview: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Report each calendar month's share of high-radiation days, overwriting existing output."""
    with _read_with_quarantine(
        spark, input_path, input_format, output_path, strict, by_name=True
    ) as weather:
        shares = radiation.radiation_share_by_month(weather, threshold)
        return _publish_report(shares, ["month"], output_path, preview)


def weekly_max_positional(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    months: int = temperature.HOTTEST_MONTHS,
    preview: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Report maximum temperatures in the hottest months, bucketed by row position.

    Prepared CSV has no day column, so its "weeks" follow file order. Overwrites existing output.
    """
    with _read_with_quarantine(
        spark, input_path, input_format, output_path, strict, by_name=True
    ) as weather:
        peaks = temperature.weekly_max_temperature(weather, "positional", months)
        return _publish_report(peaks, ["year", "month", "week"], output_path, preview)


def weekly_max_calendar(
    spark: SparkSession,
    observations_path: str,
    locations_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    months: int = temperature.HOTTEST_MONTHS,
    preview: bool = True,
) -> DataFrame:
    """Report maximum temperatures in the hottest months by date-based week of the month.

    Reads the raw files, which still contain the full date. Overwrites existing output.
    """
    if input_format == "csv":
        # Text is parsed only in rows that have a district, so here the join must come first.
        weather = read_and_prepare(spark, observations_path, locations_path)
        hottest_month_rows = temperature.rows_in_hottest_months(weather, months)
    else:
        observations = weather_files.read_observations(
            spark, observations_path, input_format
        )
        locations = weather_files.read_locations(spark, locations_path, input_format)
        hottest_month_rows = temperature.observations_in_hottest_months(
            observations, locations, months
        )
    peaks = temperature.calendar_week_peaks(hottest_month_rows)
    return _publish_report(peaks, ["year", "month", "week"], output_path, preview)


@contextmanager
def _read_with_quarantine(
    spark: SparkSession,
    input_path: str,
    input_format: str,
    output_path: str,
    strict: bool,
    by_name: bool = False,
) -> Iterator[DataFrame]:
    """Yield the valid weather records, then quarantine invalid ones once the report is written."""
    records = weather_files.read_prepared_records(
        spark, input_path, input_format, by_name
    )
    invalid_records = weather_files.select_invalid_records(records)
    if strict:
        RejectedInputError.raise_if_any(
            invalid_records, "was cut off or lacks its district, year or month"
        )
    # Count invalid records during the report's scan to avoid a second read of clean input.
    records, get_invalid_count = observe_count(records, F.col("fault").isNotNull())
    yield weather_files.parse_valid_records(records)
    if get_invalid_count() != 0:
        write_csv(invalid_records, files.join(output_path, QUARANTINE_DIR))


def _check_output_path(spark: SparkSession, output_path: str, overwrite: bool) -> None:
    if not overwrite and files.exists(spark, output_path):
        raise FileExistsError(f"The output folder exists already: {output_path}")


def _publish_report(
    report: DataFrame, sort_cols: list[str], output_path: str, preview: bool
) -> DataFrame:
    """Materialize the sorted report once, then optionally preview it, write it and return it."""
    report = pin(report.orderBy(*sort_cols))
    if preview:
        report.show(truncate=False)
    write_csv(report, output_path)
    return report
