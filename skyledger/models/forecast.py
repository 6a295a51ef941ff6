"""A year-ahead forecast of each district's monthly mean temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.climate.trends import district_monthly_temperatures
from skyledger.functions.dates import month_index

FORECAST_YEAR = 2017

_MONTHS_PER_YEAR = 12


def forecast_year(
    observations: DataFrame,
    locations: DataFrame,
    year: int = FORECAST_YEAR,
    min_history_months: int = 24,
    half_life_months: float = 4,
) -> DataFrame:
    """Forecast `year` from earlier years, returning (district, month, actual, forecast, baseline).

    The forecast is the calendar month's normal plus the district's exponentially weighted mean
    deviation from its normals, with a half-life of `half_life_months`. This tracks level shifts
    caused by locations opening and closing. The baseline is the mean of all earlier months.
    A district must have all twelve calendar months in its history.
    """
    mean_temp = F.col("mean_temperature")
    historical_temp = F.col("past")
    district_window = Window.partitionBy("district")
    age_months = (
        F.max(F.when(historical_temp.isNotNull(), month_index())).over(district_window)
        - month_index()
    )
    weight = F.when(
        historical_temp.isNotNull(), F.pow(0.5, age_months / half_life_months)
    )
    monthly_stats = (
        district_monthly_temperatures(observations, locations)
        .filter(F.col("year") <= year)
        .withColumn("past", F.when(F.col("year") < year, mean_temp))
        .withColumn("weight", weight)
        .groupBy("district", "month")
        .agg(
            F.max(F.when(F.col("year") == year, mean_temp)).alias("actual"),
            F.avg(historical_temp).alias("normal"),
            F.count(historical_temp).alias("years"),
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * historical_temp).alias("weighted"),
        )
    )
    normal = F.col("normal")
    history_months = F.sum("years").over(district_window)
    weighted_deviation = F.sum(F.col("weighted") - F.col("weight") * normal).over(
        district_window
    )
    has_all_months = F.count(normal).over(district_window) == _MONTHS_PER_YEAR
    has_enough_history = has_all_months & (history_months >= min_history_months)
    return (
        monthly_stats.select(
            "district",
            "month",
            "actual",
            (
                normal
                + F.try_divide(
                    weighted_deviation, F.sum("weight").over(district_window)
                )
            ).alias("forecast"),
            F.try_divide(
                F.sum(normal * F.col("years")).over(district_window), history_months
            ).alias("baseline"),
            has_enough_history.alias("qualifies"),
        )
        .filter("qualifies")
        .drop("qualifies")
    )
