"""Estimates computed from a saved stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import percentage
from skyledger.operators.sampling import stratified_sample
from skyledger.reports.radiation import high_radiation_flag
from skyledger.schemas import PREPARED_FIELDS
from skyledger.weather.observations import DAY_KEY, filter_valid_dates
from skyledger.weather.prepared import with_district


def sample_by_month(
    observations: DataFrame, locations: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample 1/`one_in` of the prepared rows per calendar month, with its total `row_count`."""
    prepared_df = with_district(filter_valid_dates(observations), locations)
    prepared_df = prepared_df.select("row_no", *DAY_KEY, *PREPARED_FIELDS)
    return stratified_sample(prepared_df, "month", "row_no", one_in, seed)


def radiation_share(sample: DataFrame) -> DataFrame:
    """Estimate the percentage of high-radiation rows per month; missing values count as not high."""
    return sample.groupBy("month", "row_count").agg(
        F.count("*").alias("sample_rows"),
        percentage(F.count_if(high_radiation_flag() == 1), F.count("*")).alias(
            "estimated_percentage"
        ),
    )
