"""Rainfall indices and extremes from daily location data. Depths are in millimetres."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.weather.observations import with_year_month, filter_non_negative

WET_DAY_MM = 1

_EULER_GAMMA = 0.5772156649


def annual_indices(days: DataFrame) -> DataFrame:
    """Compute rainfall indices per location and year.

    These include the total, the 1-day and 5-day maxima, and the longest dry and wet spells.
    Spells and 5-day windows never span missing days, invalid days or a year boundary.
    """
    depth = F.col("precipitation_sum")
    is_wet = F.col("wet")
    obs_date = F.col("obs_date")
    window = Window.partitionBy("location_id", "year").orderBy(obs_date)
    has_five_days = F.datediff(obs_date, F.lag(obs_date, 4).over(window)) == 4
    continues_spell = (F.datediff(obs_date, F.lag(obs_date).over(window)) == 1) & (
        F.lag(is_wet).over(window) == is_wet
    )
    spell_start = F.max("starts_spell").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    spell_days = F.col("spell_days")
    return (
        _filter_valid_days(days)
        .withColumn("wet", depth >= WET_DAY_MM)
        .withColumn(
            "five_days",
            F.when(has_five_days, F.sum(depth).over(window.rowsBetween(-4, 0))),
        )
        .withColumn("starts_spell", F.when(continues_spell, None).otherwise(obs_date))
        .withColumn("spell_days", F.datediff(obs_date, spell_start) + 1)
        .groupBy("location_id", "year")
        .agg(
            F.count("*").cast("int").alias("valid_days"),
            F.count_if(is_wet).cast("int").alias("wet_days"),
            F.sum(depth).alias("total_mm"),
            F.max(depth).alias("max_1_day_mm"),
            F.max("five_days").alias("max_5_day_mm"),
            F.max(F.when(is_wet, 0).otherwise(spell_days)).alias("longest_dry_spell"),
            F.max(F.when(is_wet, spell_days).otherwise(0)).alias("longest_wet_spell"),
        )
    )


def return_levels(
    days: DataFrame,
    return_years: Sequence[int] = (2, 10, 50),
    min_days_per_year: int = 300,
    min_years: int = 4,
) -> DataFrame:
    """Estimate daily rainfall return levels per location from a Gumbel fit to annual maxima."""
    moments = (
        _filter_valid_days(days)
        .groupBy("location_id", "year")
        .agg(F.max("precipitation_sum").alias("heaviest"), F.count("*").alias("days"))
        .filter(F.col("days") >= min_days_per_year)
        .groupBy("location_id")
        .agg(
            F.count("*").cast("int").alias("years_used"),
            F.avg("heaviest").alias("mean"),
            F.stddev_samp("heaviest").alias("spread"),
        )
        .filter(F.col("years_used") >= min_years)
    )
    periods = list(return_years)
    factors = F.map_from_arrays(
        F.lit(periods), F.lit([_gumbel_factor(n) for n in periods])
    )
    return_level = F.col("mean") + F.col("spread") * F.col("factor")
    return moments.select(
        "*", F.explode(factors).alias("return_years", "factor")
    ).select(
        "location_id", "return_years", "years_used", return_level.alias("level_mm")
    )


def _gumbel_factor(return_period: int) -> float:
    """Return the method-of-moments Gumbel frequency factor for a return period in years.

    The factor is the number of standard deviations above the mean annual maximum.
    """
    return (
        -math.sqrt(6)
        / math.pi
        * (_EULER_GAMMA + math.log(math.log(return_period / (return_period - 1))))
    )


def _filter_valid_days(days: DataFrame) -> DataFrame:
    return with_year_month(filter_non_negative(days, "precipitation_sum"))
