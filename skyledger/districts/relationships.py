"""Statistical relationships between measures within a district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import SECONDS_PER_HOUR, ceil_div
from skyledger.operators.joins import lookup_join
from skyledger.operators.moments import correlation, compute_pairwise_moments
from skyledger.operators.selection import kth_smallest
from skyledger.schemas import MEASURES
from skyledger.sources.workspace import pin
from skyledger.weather.observations import filter_valid_dates, filter_non_negative
from skyledger.weather.prepared import with_district

_MIN_CORRELATED_ROWS = 3


def measure_correlations(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations per district over rows where both measures are non-null.

    The correlation is null if there are fewer than three such rows or either measure is constant
    across them.
    """
    district_observations = with_district(filter_valid_dates(observations), locations)
    pearson = F.when(F.col("pair_count") >= _MIN_CORRELATED_ROWS, correlation())
    return compute_pairwise_moments(
        district_observations, ["district"], sorted(MEASURES)
    ).select(
        "district", "measure_a", "measure_b", "pair_count", pearson.alias("correlation")
    )


def low_evapotranspiration_conditions(
    observations: DataFrame, locations: DataFrame, percentile: int = 10
) -> DataFrame:
    """Mean rain, sunshine and wind on the rows with a district-month's lowest evapotranspiration.

    `threshold` is the exact value at the given percentile; rows that tie with it are included.
    """
    measures = {
        "mean_precipitation_hours": F.col("precipitation_hours"),
        "mean_sunshine_hours": F.col("sunshine_duration") / SECONDS_PER_HOUR,
        "mean_wind_speed": F.col("wind_speed_max"),
    }
    group_keys = ["district", "month"]
    valid_observations = filter_non_negative(
        filter_valid_dates(observations),
        "evapotranspiration",
        "precipitation_hours",
        "sunshine_duration",
        "wind_speed_max",
    )
    # Aggregate the sums together with the value counts so the observations are scanned only once.
    value_counts = pin(
        with_district(valid_observations, locations)
        .groupBy(*group_keys, F.col("evapotranspiration").alias("value"))
        .agg(
            F.count("*").alias("weight"),
            *[F.sum(value).alias(name) for name, value in measures.items()],
        )
    )
    thresholds = kth_smallest(
        value_counts, group_keys, lambda n: ceil_div(n * percentile, 100), "threshold"
    )
    return (
        lookup_join(value_counts, pin(thresholds), group_keys, "value")
        .filter(F.col("value") <= F.col("threshold"))
        .groupBy(*group_keys, "threshold")
        .agg(
            F.sum("weight").alias("low_rows"),
            *[(F.sum(name) / F.sum("weight")).alias(name) for name in measures],
        )
    )
