"""Detection of runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_consecutive_runs(
    daily_df: DataFrame, by: Sequence[str], *aggregates: Column, min_days: int = 1
) -> DataFrame:
    """Return one row per run of at least `min_days` consecutive `obs_date` values.

    The output columns are `by`, start_date, end_date, run_days and `aggregates`. Dates must be
    unique within a group, which also bounds the group's size by the number of calendar days.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("obs_date"))
    return (
        daily_df.withColumn("_run", F.unix_date("obs_date") - row_number)
        .groupBy(*by, "_run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("run_days"),
            *aggregates,
        )
        .filter(F.col("run_days") >= min_days)
        .drop("_run")
    )
