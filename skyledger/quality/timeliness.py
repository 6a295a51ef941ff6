"""Reporting latency metrics, which indicate when a month's figures can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import ceil_div
from skyledger.operators.selection import kth_smallest
from skyledger.sources.workspace import pin
from skyledger.weather.feed import reports
from skyledger.weather.locations import current_locations
from skyledger.weather.observations import (
    DAY_KEY,
    filter_with_date_and_location,
    with_year_month,
)
from skyledger.weather.prepared import DISTRICT_MONTH

_SECONDS_PER_DAY = 86_400


def reporting_timeliness(
    feed: DataFrame, locations: DataFrame, late_after_seconds: int = _SECONDS_PER_DAY
) -> DataFrame:
    """Aggregate the delay from the end of a local day to its first report, by district and month.

    Returns reported and late day counts and the exact median, p95 and maximum delay in seconds. A
    report sent before its day ends has a negative delay. Locations with no UTC offset are excluded.
    """
    utc_offsets_df = current_locations(
        locations, "city_name", "utc_offset_seconds"
    ).dropna()
    first_reports_df = (
        filter_with_date_and_location(reports(feed))
        .groupBy(*DAY_KEY)
        .agg(F.min("sent_at").alias("sent_at"))
    )
    day_end_seconds = (F.unix_date("obs_date") + 1).cast("bigint") * _SECONDS_PER_DAY
    delay = F.unix_seconds("sent_at") - day_end_seconds + F.col("utc_offset_seconds")
    delay_counts_df = pin(
        with_year_month(first_reports_df)
        .join(utc_offsets_df.withColumnRenamed("city_name", "district"), "location_id")
        .groupBy(*DISTRICT_MONTH, delay.alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    late_count = F.when(F.col("value") > late_after_seconds, F.col("weight")).otherwise(
        0
    )
    stats_df = delay_counts_df.groupBy(*DISTRICT_MONTH).agg(
        F.sum("weight").alias("reported_days"),
        F.sum(late_count).alias("late_days"),
        F.max("value").alias("max_delay_seconds"),
    )
    rank_fns = {
        "median_delay_seconds": lambda n: ceil_div(n, 2),
        "p95_delay_seconds": lambda n: ceil_div(95 * n, 100),
    }
    for name, rank_fn in rank_fns.items():
        stats_df = stats_df.join(
            kth_smallest(delay_counts_df, DISTRICT_MONTH, rank_fn, name), DISTRICT_MONTH
        )
    return stats_df.select(
        *DISTRICT_MONTH, "reported_days", "late_days", *rank_fns, "max_delay_seconds"
    )
