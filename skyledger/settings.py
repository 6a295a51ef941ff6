"""Session configuration helpers, mainly for the size thresholds that control partitioning."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.skyledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may process before the key is split."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core, with at most about `get_rows_per_task` rows each.

    Spark sizes tasks by compressed shuffle bytes, which are a poor estimate of memory usage.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        -(-row_count // max(get_rows_per_task(spark), 1)),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the adaptive broadcast join threshold in bytes; negative disables broadcasting."""
    threshold = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    threshold = threshold or spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?b?", threshold.strip().lower()
    ).groups()
    return int(amount) * _BYTE_UNITS[unit]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
