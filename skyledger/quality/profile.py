"""A statistical profile of each measure in each district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.selection import median
from skyledger.schemas import MEASURES
from skyledger.sources.workspace import pin
from skyledger.weather.observations import filter_valid_dates
from skyledger.weather.prepared import with_district


def profile_measures(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute null count, range, mean, exact median and standard deviation per district and measure.

    Implausible values are included.
    """
    district_observations = with_district(filter_valid_dates(observations), locations)
    readings = district_observations.select(
        "district", F.posexplode(F.array(*MEASURES)).alias("index", "value")
    )
    group_cols = ["district", "index"]
    counts = pin(
        readings.groupBy(*group_cols, "value").agg(F.count("*").alias("weight"))
    )
    value, weight = F.col("value"), F.col("weight")
    medians = pin(median(counts.filter(value.isNotNull()), group_cols, "median_value"))

    # The median is always within one standard deviation of the mean, so shifting by it keeps the
    # sum of squares numerically stable.
    deviation = value - F.col("median_value")
    non_null_count = F.sum(F.when(value.isNotNull(), weight).otherwise(0))
    mean_offset = F.try_divide(F.sum(weight * deviation), non_null_count)
    sum_of_squares = (
        F.sum(weight * deviation * deviation)
        - non_null_count * mean_offset * mean_offset
    )
    return (
        lookup_join(counts, medians, group_cols, "value", "left")
        .groupBy("district", F.get(F.lit(list(MEASURES)), "index").alias("measure"))
        .agg(
            non_null_count.alias("value_count"),
            (F.sum(weight) - non_null_count).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum(weight * value), non_null_count).alias("mean_value"),
            F.max("median_value").alias("median_value"),
            F.sqrt(F.try_divide(sum_of_squares, non_null_count - 1)).alias("std_dev"),
        )
    )
