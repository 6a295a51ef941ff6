"""Deterministic, exact-size stratified sampling for a few large strata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.numbers import ceil_div
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.workspace import pin


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample `ceil(row_count / one_in_n)` rows per stratum and add the stratum's `row_count`.

    Selects the rows with the lowest hashes of their unique `key`, so the sample does not depend on
    input partitioning. To avoid sorting a whole stratum in one task, hashes are bucketed by their
    leading bits, and the bucket counts determine how many rows to take from each bucket.
    """
    bucket_bits = (16 * settings.get_shuffle_partitions(df.sparkSession)).bit_length()
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key))
    hashed = hashed.withColumn("_bin", F.shiftright("_lot", 64 - bucket_bits))

    stratum_window = Window.partitionBy(stratum)
    preceding_window = stratum_window.orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = F.zeroifnull(F.sum("count").over(preceding_window))
    remaining_quota = ceil_div(F.col("row_count"), one_in_n) - preceding_count
    quotas = pin(
        hashed.groupBy(stratum, "_bin")
        .count()
        .withColumn("row_count", F.sum("count").over(stratum_window))
        .select(stratum, "_bin", "row_count", remaining_quota.alias("_quota"))
        .filter(F.col("_quota") > 0)
    )
    # Unlike the join, this filter is pushed down to the scan, so most rows skip upstream shuffles.
    max_bucket = quotas.agg(F.max("_bin")).first()[0]
    rank = F.row_number().over(Window.partitionBy(stratum, "_bin").orderBy("_lot", key))
    return (
        hashed.filter(F.col("_bin") <= F.lit(max_bucket))
        .join(broadcast_if_small(quotas), [stratum, "_bin"])
        .withColumn("_turn", rank)
        .filter(F.col("_turn") <= F.col("_quota"))
        .select(*df.columns, "row_count")
    )
