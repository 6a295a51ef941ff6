"""Rolling weather aggregates per location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.weather.observations import DAY_KEY


def trailing_weather(days: DataFrame, span_days: int = 30) -> DataFrame:
    """Aggregate precipitation and temperature over a trailing window ending on each location-day.

    The window is a range of calendar days, so missing days do not extend it.
    """
    window = (
        Window.partitionBy("location_id").orderBy("day").rangeBetween(1 - span_days, 0)
    )
    return days.withColumn("day", F.unix_date("obs_date")).select(
        *DAY_KEY,
        F.count("*").over(window).cast("int").alias("days_present"),
        F.sum("precipitation_hours").over(window).alias("total_precipitation"),
        F.avg("temperature_2m_mean").over(window).alias("mean_temperature"),
        F.max("temperature_2m_max").over(window).alias("max_temperature"),
    )
