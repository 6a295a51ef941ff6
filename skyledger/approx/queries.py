"""Approximate queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.approx import samples, sketches
from skyledger.sources.tables import read_network, read_table, write_table
from skyledger.sources.workspace import resolve_output_folder


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th percentile of every measure per district."""
    return sketches.measure_quantiles(*read_network(spark, data_dir))


def approx_network_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and merge them to estimate distinct reporting locations per period."""
    summaries = sketches.monthly_coverage_summaries(
        read_table(spark, data_dir, "observations")
    )
    saved_summaries = write_table(
        summaries, resolve_output_folder(spark, output, "coverage")
    )
    return sketches.coverage_by_period(saved_summaries)


def sampled_radiation_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a reproducible one-in-ten sample and estimate the high-radiation share from it."""
    sample = samples.sample_by_month(*read_network(spark, data_dir))
    return samples.radiation_share(
        write_table(sample, resolve_output_folder(spark, output, "sample"))
    )
