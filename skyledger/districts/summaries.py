"""District summary tables: percentages, seasonal means, a monthly pivot and a dashboard cube."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import SECONDS_PER_HOUR, percentage
from skyledger.operators import figures
from skyledger.reports.radiation import high_radiation_flag
from skyledger.weather.observations import filter_valid_dates
from skyledger.weather.prepared import (
    FIRST_REPORT_YEAR,
    aggregate_by_location,
    summarise_districts,
)

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def radiation_exceedance(
    observations: DataFrame,
    locations: DataFrame,
    thresholds: Sequence[int] = (5, 10, 15, 20, 25),
) -> DataFrame:
    """Compute the percentage of rows above each threshold (MJ/m²) per district and calendar month."""
    exceedance_metrics = {
        str(threshold): figures.total(high_radiation_flag(threshold))
        for threshold in thresholds
    }
    monthly_counts = summarise_districts(
        filter_valid_dates(observations),
        locations,
        ["district", "month"],
        row_count=figures.row_count(),
        **exceedance_metrics,
    )
    threshold_counts = monthly_counts.unpivot(
        ["district", "month", "row_count"],
        list(exceedance_metrics),
        "threshold",
        "above",
    )
    percentage_above = percentage("above", "row_count").alias("percentage_above")
    return threshold_counts.select(
        "district",
        "month",
        F.col("threshold").cast("int"),
        "row_count",
        percentage_above,
    )


def seasonal_evapotranspiration(
    observations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Mean evapotranspiration per district and farming season, under the year the season starts."""
    month = F.col("month")
    seasonal_observations = filter_valid_dates(observations).withColumns(
        {
            "season_year": F.col("year") - (month <= 3).cast("int"),
            "season": F.when(month.between(4, 8), "apr_aug").otherwise("sep_mar"),
        }
    )
    return summarise_districts(
        seasonal_observations,
        locations,
        ["district", "season_year", "season"],
        value_count=figures.value_count("evapotranspiration"),
        mean_evapotranspiration=figures.mean("evapotranspiration"),
    )


def hot_month_share(
    observations: DataFrame, locations: DataFrame, threshold: float = 30
) -> DataFrame:
    """Compute the percentage of observed months averaging above `threshold` per district and year."""
    monthly_means = summarise_districts(
        filter_valid_dates(observations),
        locations,
        ["district", "year", "month"],
        mean=figures.exact_mean("temperature_2m_mean"),
    )
    return (
        monthly_means.filter(F.col("mean").isNotNull())
        .groupBy("district", "year")
        .agg(
            F.count("*").cast("int").alias("months_observed"),
            F.count_if(F.col("mean") > threshold).cast("int").alias("hot_months"),
        )
        .withColumn("hot_percentage", percentage("hot_months", "months_observed"))
    )


def precipitation_matrix(
    observations: DataFrame, locations: DataFrame, min_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Pivot precipitation hours to one row per district and year, with one column per month."""
    hours = F.col("precipitation_hours")
    monthly_metrics = {
        f"hours_{name}": figures.total(F.when(F.col("month") == number, hours))
        for number, name in enumerate(MONTH_NAMES, start=1)
    }
    report_observations = filter_valid_dates(observations).filter(
        F.col("year") >= min_year
    )
    return summarise_districts(
        report_observations,
        locations,
        ["district", "year"],
        **monthly_metrics,
        hours_year=figures.total(hours),
    )


def dashboard_cube(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a cube of aggregates by district, year and month; a null key means "all"."""
    weather_metrics = {
        "total_precipitation": figures.total("precipitation_hours"),
        "mean_temperature": figures.mean("temperature_2m_mean"),
        "max_temperature": figures.max_metric("temperature_2m_max"),
        "mean_sunshine_hours": figures.mean(
            F.col("sunshine_duration") / SECONDS_PER_HOUR
        ),
        "max_wind": figures.max_metric("wind_speed_max"),
    }
    count_metrics = {"row_count": figures.row_count()}
    group_keys = ["district", "year", "month"]
    # Pre-aggregate so the cube's 8x row expansion applies to location-months, not raw observations.
    partials = aggregate_by_location(
        filter_valid_dates(observations),
        locations,
        group_keys,
        count_metrics | weather_metrics,
    )
    return partials.cube(*group_keys).agg(
        *figures.final_aggregates(count_metrics),
        F.count_distinct("location_id").alias("location_count"),
        *figures.final_aggregates(weather_metrics),
    )


def wind_rose(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute wind frequency, mean speed and maximum gust per district and compass sector.

    Only rows with a direction from 0 to 360 degrees and a non-negative speed are included.
    """
    direction = F.col("wind_direction")
    sector_index = F.floor(direction / 360 * len(COMPASS_SECTORS) + 0.5) % len(
        COMPASS_SECTORS
    )
    is_valid = direction.between(0, 360) & (F.col("wind_speed_max") >= 0)
    valid_observations = filter_valid_dates(observations).filter(is_valid)
    sector_stats = summarise_districts(
        valid_observations.withColumn(
            "sector", F.get(F.lit(list(COMPASS_SECTORS)), sector_index.cast("int"))
        ),
        locations,
        ["district", "sector"],
        row_count=figures.row_count(),
        mean_wind_speed=figures.mean("wind_speed_max"),
        max_gust=figures.max_metric("wind_gusts_max"),
    )
    district_row_count = F.sum("row_count").over(Window.partitionBy("district"))
    return sector_stats.withColumn(
        "percentage", percentage("row_count", district_row_count)
    )
