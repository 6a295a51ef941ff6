"""Approximate quantiles and distinct counts using mergeable KLL and HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import MEASURES
from skyledger.weather.observations import (
    DAY_KEY,
    filter_valid_dates,
    filter_with_date_and_location,
)
from skyledger.weather.prepared import with_district

# Gives a rank error of about 0.35% at 99% confidence, so 1% is many standard errors away.
_KLL_SIZE = 800

# 2**14 registers give a standard error of 0.8% in at most 8 KB.
_HLL_BITS = 14

_SALT_BUCKETS = 256


def measure_quantiles(
    observations: DataFrame,
    locations: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
) -> DataFrame:
    """Return percentiles (within 1% rank error) and exact counts per district and measure.

    The sketches are randomised, so estimates may differ within that error from run to run.
    """
    partial_aggs = [
        F.kll_sketch_agg_double(name, _KLL_SIZE).alias(name) for name in MEASURES
    ]
    merge_aggs = [
        F.kll_merge_agg_double(name, _KLL_SIZE).alias(name) for name in MEASURES
    ]
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), estimates))
    return (
        with_district(filter_valid_dates(observations), locations)
        .withColumn("lane", _merge_salt())
        .groupBy("district", "lane")
        .agg(*partial_aggs)
        .groupBy("district")
        .agg(*merge_aggs)
        .unpivot("district", MEASURES, "measure", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("value_count") > 0)
        .select(
            "district",
            "measure",
            "value_count",
            by_percentile.alias("percent", "estimate"),
        )
        .select("district", "measure", "percent", "value_count", "estimate")
    )


def monthly_coverage_summaries(observations: DataFrame) -> DataFrame:
    """Compute exact row counts and location and location-day HLL sketches per year and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    return (
        filter_with_date_and_location(observations)
        .withColumn("lane", _merge_salt())
        .groupBy("year", "month", "lane")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("location_id"), _HLL_BITS).alias("locations"),
            F.hll_sketch_agg(F.xxhash64(*DAY_KEY), _HLL_BITS).alias("location_days"),
        )
        .groupBy("year", "month")
        .agg(*_summary_merge_aggregates())
    )


def coverage_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up summaries into row, location and location-day counts by month, year and overall."""
    period = (
        F.when(F.col("year").isNull(), "all")
        .when(F.col("month").isNull(), F.format_string("%04d", "year"))
        .otherwise(F.format_string("%04d-%02d", "year", "month"))
    )
    return (
        summaries.rollup("year", "month")
        .agg(*_summary_merge_aggregates())
        .select(
            period.alias("period"),
            "row_count",
            F.hll_sketch_estimate("locations").alias("locations_estimate"),
            F.hll_sketch_estimate("location_days").alias("location_days_estimate"),
        )
    )


def _summary_merge_aggregates() -> list[Column]:
    sketches = [
        F.hll_union_agg(name).alias(name) for name in ("locations", "location_days")
    ]
    return [F.sum("row_count").alias("row_count"), *sketches]


def _merge_salt() -> Column:
    """Return a salt for two-stage merging, since every input task may emit a sketch per group."""
    return F.spark_partition_id() % _SALT_BUCKETS
