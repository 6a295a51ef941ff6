"""Frequency of high shortwave radiation by calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import percentage

# Daily shortwave radiation, in MJ/m^2, above which a day counts as a high-radiation day.
HIGH_RADIATION_THRESHOLD = 15


def high_radiation_flag(threshold: float = HIGH_RADIATION_THRESHOLD) -> Column:
    """Return 1 if radiation is strictly above the threshold, 0 if not, and null if it is null."""
    return (F.col("shortwave_radiation") > threshold).cast("int")


def radiation_share_by_month(
    weather: DataFrame, threshold: float = HIGH_RADIATION_THRESHOLD
) -> DataFrame:
    """Return the percentage of rows above the threshold by month, across all years and districts.

    Rows with null radiation count in the denominator; a month with only nulls returns null.
    """
    column_name = f"percentage_above_{threshold:g}_MJ".replace(".", "_")
    share = percentage(F.sum(high_radiation_flag(threshold)), F.count("*"))
    return weather.groupBy("month").agg(share.alias(column_name))
