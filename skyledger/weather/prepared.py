"""Observations joined to their districts, row by row or as summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import dates
from skyledger.operators.figures import Metric, final_aggregates, partial_aggregates
from skyledger.operators.joins import lookup_join
from skyledger.schemas import PREPARED_FIELDS
from skyledger.weather.locations import districts
from skyledger.weather.observations import filter_with_year_month

# The first year that the district reports and the recent extract cover.
FIRST_REPORT_YEAR = 2015

DISTRICT_MONTH = ["district", "year", "month"]


def with_district(
    rows: DataFrame, locations: DataFrame, spread_by: str = "row_no"
) -> DataFrame:
    """Add `district` to each row. Rows of unlisted or unnamed locations drop out."""
    return lookup_join(rows, districts(locations), ["location_id"], spread_by)


def prepare_weather(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """The ten prepared columns for every observation that has a district, a year and a month.

    Repeated rows stay. `obs_date` (null unless the date is a real day) and `row_no` follow the
    ten columns, and cost nothing unless they are used.
    """
    return select_prepared_columns(
        with_district(filter_with_year_month(observations), locations)
    )


def select_prepared_columns(rows: DataFrame) -> DataFrame:
    """The columns of `prepare_weather`, from rows that have their district, year and month."""
    return rows.select(
        *PREPARED_FIELDS, dates.real_date(F.col("date")).alias("obs_date"), "row_no"
    )


def recent_extract(weather: DataFrame, min_year: int = FIRST_REPORT_YEAR) -> DataFrame:
    """District, year, month, precipitation hours and mean temperature from `min_year` on."""
    return weather.filter(F.col("year") >= min_year).select(
        "district",
        "year",
        "month",
        "precipitation_hours",
        F.col("temperature_2m_mean").alias("temperature_mean"),
    )


def aggregate_by_location(
    rows: DataFrame,
    locations: DataFrame,
    by: Sequence[str],
    figures: Mapping[str, Metric],
) -> DataFrame:
    """Partial figures per location and `by`, each with its location's district."""
    grain = [name for name in by if name != "district"]
    partials = rows.groupBy("location_id", *grain).agg(*partial_aggregates(figures))
    return partials.join(districts(locations), "location_id")


def summarise_districts(
    rows: DataFrame, locations: DataFrame, by: Sequence[str], **figures: Metric
) -> DataFrame:
    """Named figures over the rows that have a district, grouped by `by`, which may include it.

    The result equals that of joining first, but only per-location partials are shuffled.
    """
    partials = aggregate_by_location(rows, locations, by, figures)
    return partials.groupBy(*by).agg(*final_aggregates(figures))
