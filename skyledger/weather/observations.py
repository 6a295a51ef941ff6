"""Raw observations with parsed dates, and the one reading that stands for each location and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import dates
from skyledger.operators.columns import with_column_no_pushdown, nullify_non_finite
from skyledger.schemas import READINGS

DAY_KEY = ["location_id", "obs_date"]

MIN_DAYS_PER_MONTH = 20


def with_year_month(days: DataFrame) -> DataFrame:
    """Add the `year` and `month` of `obs_date`."""
    return days.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")})


def filter_non_negative(rows: DataFrame, *names: str) -> DataFrame:
    """Rows in which all the named amounts are known and not negative, as error codes are."""
    for name in names:
        rows = rows.filter(F.col(name) >= 0)
    return rows


def filter_with_year_month(rows: DataFrame) -> DataFrame:
    """Rows whose `date` gives a `year` and a `month`, real or not, with finite measures."""
    parsed = with_column_no_pushdown(rows, "_period", dates.year_month(F.col("date")))
    known = parsed.filter(F.col("_period").isNotNull())
    return nullify_non_finite(known.select(*rows.columns, "_period.*"))


def filter_valid_dates(rows: DataFrame) -> DataFrame:
    """Rows whose `date` is a real day, with `obs_date`, `year`, `month` and finite measures."""
    parsed = with_column_no_pushdown(rows, "obs_date", dates.real_date(F.col("date")))
    return nullify_non_finite(
        with_year_month(parsed.filter(F.col("obs_date").isNotNull()))
    )


def filter_with_date_and_location(rows: DataFrame) -> DataFrame:
    """`dated_rows` that name a location, listed or not."""
    return filter_valid_dates(rows.filter(F.col("location_id").isNotNull()))


def location_days(observations: DataFrame) -> DataFrame:
    """One row per location and day, with the readings of the last row sent for it.

    All per-location analyses start from this. It is what makes their windows safe: however many
    rows a location sent, it has no more location-days than the calendar has days. Readings that
    an analysis does not use are neither read nor shuffled.
    """
    readings = [name for name in READINGS if name in observations.columns]
    return deduplicate_location_days(
        filter_with_date_and_location(observations), *readings
    )


def deduplicate_location_days(located: DataFrame, *columns: str) -> DataFrame:
    """`location_days` with chosen columns, for rows whose dates are parsed already."""
    # `row_no` is unique, so every `max_by` picks the same row. Unlike one maximum over a struct,
    # separate primitive buffers keep this a hash aggregation.
    last = [F.max_by(name, "row_no").alias(name) for name in columns]
    return located.groupBy(*DAY_KEY).agg(*last)


def select_complete_readings(days: DataFrame, *names: str) -> DataFrame:
    """The location-days that have all of the named readings, with only those readings."""
    return days.select(*DAY_KEY, *names).dropna(subset=list(names))


def compute_monthly_temperatures(
    days: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Each location's `mean_temperature` in every month with at least `min_days` daily values."""
    return (
        with_year_month(days)
        .groupBy("location_id", "year", "month")
        .agg(
            F.avg("temperature_2m_mean").alias("mean_temperature"),
            F.count("temperature_2m_mean").alias("_days"),
        )
        .filter(F.col("_days") >= min_days)
        .drop("_days")
    )
