"""Heat waves, record highs and growing degree days, computed from location-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import ceil_div
from skyledger.operators.runs import find_consecutive_runs
from skyledger.weather.observations import DAY_KEY, select_complete_readings


def heat_waves(days: DataFrame, percent: int = 90, min_days: int = 3) -> DataFrame:
    """Find runs of days whose maximum exceeds the location's all-time `percent` percentile."""
    temperature = F.col("temperature_2m_max")
    location_window = Window.partitionBy("location_id")
    threshold_rank = ceil_div(F.count("*").over(location_window) * percent, 100)
    is_threshold = (
        F.row_number().over(location_window.orderBy(temperature)) == threshold_rank
    )
    hot_days = (
        select_complete_readings(days, "temperature_2m_max")
        .withColumn("threshold", F.when(is_threshold, temperature))
        .withColumn("threshold", F.max("threshold").over(location_window))
        .filter(temperature > F.col("threshold"))
    )
    waves = find_consecutive_runs(
        hot_days,
        ["location_id"],
        F.max(temperature).alias("peak_temperature"),
        F.max("threshold").alias("threshold"),
        min_days=min_days,
    )
    return waves.withColumnRenamed("run_days", "wave_days")


def record_highs(days: DataFrame, min_history_days: int = 30) -> DataFrame:
    """Find days that set a record high for their location and calendar month, across years."""
    temperature = F.col("temperature_2m_max")
    history_window = (
        Window.partitionBy("location_id", "month")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_record_high = F.coalesce(temperature > F.col("previous_record"), F.lit(True))
    return (
        select_complete_readings(days, "temperature_2m_max")
        .withColumn("month", F.month("obs_date"))
        .withColumn("previous_record", F.max(temperature).over(history_window))
        .withColumn("history_days", F.count("*").over(history_window))
        .filter(is_record_high)
        # Only record highs remain, so the preceding row in the window is the previous record.
        .withColumn("previous_date", F.max("obs_date").over(history_window))
        .filter(F.col("history_days") >= min_history_days)
        .select(*DAY_KEY, temperature, "previous_record", "previous_date")
    )


def growing_degree_days(days: DataFrame, base: float = 10) -> DataFrame:
    """Compute daily and year-to-date degree days from mean temperature above `base` (Celsius)."""
    ytd_window = (
        Window.partitionBy("location_id", "year")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    degree_days = F.greatest(F.col("temperature_2m_mean") - base, F.lit(0.0))
    return (
        select_complete_readings(days, "temperature_2m_mean")
        .withColumns({"degree_days": degree_days, "year": F.year("obs_date")})
        .select(
            *DAY_KEY,
            "degree_days",
            F.sum("degree_days").over(ytd_window).alias("cumulative_degree_days"),
            F.count("*").over(ytd_window).cast("int").alias("days_counted"),
        )
    )
