"""Gap and stuck-sensor detection for each location's daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index, split_month_index
from skyledger.functions.numbers import percentage
from skyledger.operators.runs import find_consecutive_runs
from skyledger.schemas import MEASURES
from skyledger.weather.observations import (
    DAY_KEY,
    select_complete_readings,
    with_year_month,
)

# Measures that rarely repeat on consecutive days unless the sensor has failed.
VARYING_MEASURES = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "shortwave_radiation",
    "wind_speed_max",
)


def reporting_gaps(days: DataFrame) -> DataFrame:
    """Return each run of missing days between two reported days at a location."""
    next_date = F.lead("obs_date").over(
        Window.partitionBy("location_id").orderBy("obs_date")
    )
    return days.select(
        "location_id",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.datediff(next_date, "obs_date") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def monthly_completeness(days: DataFrame) -> DataFrame:
    """Count reported and complete days for every month in each location's reporting period."""
    is_complete = F.least(*[F.col(name).isNotNull() for name in MEASURES])
    months = (
        with_year_month(days)
        .groupBy("location_id", month_index().alias("number"))
        .agg(
            F.count("*").alias("days_reported"),
            F.count_if(is_complete).alias("days_complete"),
        )
    )
    # Explode each reported month to add rows for the missing months that follow it.
    reported_month = F.col("number")
    next_reported_month = F.lead(reported_month).over(
        Window.partitionBy("location_id").orderBy(reported_month)
    )
    months = months.withColumn(
        "until", F.coalesce(next_reported_month - 1, reported_month)
    )
    months = months.withColumn("listed", F.explode(F.sequence(reported_month, "until")))
    counts = [
        F.when(F.col("listed") == reported_month, F.col(name))
        .otherwise(0)
        .cast("int")
        .alias(name)
        for name in ("days_reported", "days_complete")
    ]
    year, month = split_month_index(F.col("listed"))
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))).alias(
        "days_in_month"
    )
    return months.select("location_id", year, month, days_in_month, *counts).withColumn(
        "complete_percentage", percentage("days_complete", "days_in_month")
    )


def stuck_runs(
    days: DataFrame, measures: Sequence[str] = VARYING_MEASURES, min_days: int = 5
) -> DataFrame:
    """Find runs of at least `min_days` (two or more) consecutive days with identical readings."""
    window = Window.partitionBy("location_id").orderBy("obs_date")
    is_consecutive = F.datediff("obs_date", F.lag("obs_date").over(window)) == 1
    # Only the few readings equal to the previous day's value are unpivoted and sorted again.
    repeated_cols = [
        F.when(
            is_consecutive & (F.lag(name).over(window) == F.col(name)), F.col(name)
        ).alias(name)
        for name in measures
    ]
    stack_args = [column for name in measures for column in (F.lit(name), F.col(name))]
    repeated_readings = (
        days.select(*DAY_KEY, *repeated_cols)
        .select(
            *DAY_KEY,
            F.stack(F.lit(len(measures)), *stack_args).alias("measure", "reading"),
        )
        .filter(F.col("reading").isNotNull())
    )
    runs = find_consecutive_runs(
        repeated_readings, ["location_id", "measure", "reading"], min_days=min_days - 1
    )
    return runs.select(
        "location_id",
        "measure",
        F.date_sub("start_date", 1).alias("start_date"),
        "end_date",
        (F.col("run_days") + 1).alias("run_days"),
        "reading",
    )


def fill_temperature_gaps(days: DataFrame, max_hole_days: int = 7) -> DataFrame:
    """Linearly interpolate daily mean temperatures for gaps of up to `max_hole_days` days."""
    temperature = F.col("temperature_2m_mean")
    window = Window.partitionBy("location_id").orderBy("obs_date")
    gaps = (
        select_complete_readings(days, "temperature_2m_mean")
        .withColumn(
            "hole_days", F.datediff(F.lead("obs_date").over(window), "obs_date") - 1
        )
        .withColumn("rise", F.lead(temperature).over(window) - temperature)
        .filter(F.col("hole_days").between(1, max_hole_days))
    )
    interpolated = temperature + F.col("rise") * F.col("step") / (
        F.col("hole_days") + 1
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "hole_days"))).select(
        "location_id",
        F.date_add("obs_date", "step").alias("obs_date"),
        "hole_days",
        interpolated.alias("filled_temperature"),
    )
