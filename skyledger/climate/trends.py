"""District temperature anomalies and year-over-year trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import figures
from skyledger.operators.selection import median
from skyledger.sources.workspace import pin
from skyledger.weather.observations import filter_valid_dates
from skyledger.weather.prepared import DISTRICT_MONTH, summarise_districts


def district_monthly_temperatures(
    observations: DataFrame, locations: DataFrame, exact: bool = False
) -> DataFrame:
    """Compute `mean_temperature` per district, year and month, dropping months with no values."""
    mean_metric = figures.exact_mean if exact else figures.mean
    monthly_means = summarise_districts(
        filter_valid_dates(observations),
        locations,
        DISTRICT_MONTH,
        mean_temperature=mean_metric("temperature_2m_mean"),
    )
    return monthly_means.filter(F.col("mean_temperature").isNotNull())


def monthly_anomalies(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each monthly mean with its calendar-month normal and with the previous year."""
    mean = F.col("mean_temperature")
    month_window = Window.partitionBy("district", "month").orderBy("year")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    normal = F.avg(mean).over(full_window)
    return district_monthly_temperatures(observations, locations).select(
        "*",
        normal.alias("normal_temperature"),
        F.count("*").over(full_window).cast("int").alias("normal_years"),
        (mean - normal).alias("anomaly"),
        (mean - F.max(mean).over(month_window.rangeBetween(-1, -1))).alias(
            "yearly_change"
        ),
    )


def warming_trend(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the seasonal Theil-Sen slope (median pairwise slope) per district.

    Only means of the same calendar month are paired, so the number of slopes depends on the
    number of years rather than the number of readings.
    """
    mean = F.col("mean_temperature")
    slope = F.col("value")
    prior_years_window = (
        Window.partitionBy("district", "month")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    temperature_change = mean - F.col("earlier.mean_temperature")
    slope_per_decade = 10 * temperature_change / (F.col("year") - F.col("earlier.year"))
    slopes = pin(
        district_monthly_temperatures(observations, locations, exact=True)
        .withColumn(
            "earlier", F.collect_list(F.struct("year", mean)).over(prior_years_window)
        )
        .withColumn("earlier", F.explode("earlier"))
        .groupBy("district", slope_per_decade.alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    pair_counts = slopes.groupBy("district").agg(
        F.sum("weight").alias("pair_count"),
        F.sum(F.when(slope > 0, F.col("weight")).otherwise(0)).alias("rising_pairs"),
        F.sum(F.when(slope < 0, F.col("weight")).otherwise(0)).alias("falling_pairs"),
    )
    return pair_counts.join(
        median(slopes, ["district"], "degrees_per_decade"), "district"
    )
