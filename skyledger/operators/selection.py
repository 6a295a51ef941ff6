"""Exact order statistics per group, for groups of any size.

The input is a table of value counts: the grouping columns, a `value` and its `weight`. A group
with few distinct values is sorted in one task. For high-cardinality groups, iterative histograms
first narrow the range containing the target rank, and the values outside that range are aggregated
into one row on either side. Values must not be null or NaN.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.numbers import ceil_div, finite
from skyledger.operators.joins import lookup_join
from skyledger.sources.workspace import pin

_NUM_BUCKETS = 4096

RankFunction = Callable[[Column], Column]


def kth_smallest(
    counts: DataFrame, by: Sequence[str], rank_fn: RankFunction, output_col: str
) -> DataFrame:
    """Return each group's value at the 1-based rank `rank_fn(n)`, where n is its total weight.

    `counts` is read more than once, so materialize it with `pin` if it is expensive to compute.
    """
    return _find_target_bucket(counts, list(by), rank_fn).select(
        *by, F.col("value").alias(output_col)
    )


def median(counts: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Return each group's exact median, averaging the two middle values for an even count."""
    lower_median = _find_target_bucket(counts, list(by), lambda n: ceil_div(n, 2))
    needs_interpolation = F.col("_through") * 2 == F.col("_total")
    midpoint = F.when(needs_interpolation, F.col("value") / 2 + F.col("_next") / 2)
    return lower_median.select(
        *by, midpoint.otherwise(F.col("value")).alias(output_col)
    )


def _find_target_bucket(
    counts: DataFrame, by: list[str], rank_fn: RankFunction
) -> DataFrame:
    counts = counts.select(*by, "value", "weight")
    exceeds_task_limit = F.col("_distinct") > max(
        settings.get_rows_per_task(counts.sparkSession), 1
    )
    ranges = _collapse_groups(counts, by).filter(exceeds_task_limit)
    if ranges.isEmpty():
        return _find_row_at_rank(counts, by, rank_fn)

    while True:
        bucketed = _with_bucket(counts, ranges, by, "inner")
        ranges = pin(
            _find_row_at_rank(_collapse_groups(bucketed, [*by, "_slice"]), by, rank_fn)
        )
        if ranges.filter(exceeds_task_limit).isEmpty():
            break
    out_of_range_bucket = F.when(
        ~F.col("_slice").between(0, _NUM_BUCKETS), F.col("_slice")
    )
    classified = _with_bucket(counts, ranges, by, "left").withColumns(
        {
            "_outside": out_of_range_bucket,
            "_inside": F.when(out_of_range_bucket.isNull(), F.col("value")),
        }
    )
    return _find_row_at_rank(
        _collapse_groups(classified, [*by, "_outside", "_inside"]), by, rank_fn
    )


def _collapse_groups(counts: DataFrame, by: list[str]) -> DataFrame:
    """Aggregate each group into one row, using its minimum as the representative `value`."""
    return counts.groupBy(*by).agg(
        F.min("value").alias("value"),
        F.max("value").alias("_high"),
        F.sum("weight").alias("weight"),
        F.count("*").alias("_distinct"),
    )


def _with_bucket(
    counts: DataFrame, ranges: DataFrame, by: list[str], how: str
) -> DataFrame:
    """Assign equal-width buckets over each group's range, plus underflow and overflow buckets.

    Each endpoint gets its own bucket, so every iteration narrows the range, even if the endpoints
    are infinite.
    """
    bounds = ranges.select(*by, F.col("value").alias("_low"), "_high")
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    # Scale before subtracting to avoid overflow.
    scale = F.greatest(F.abs(low), F.abs(high))
    fraction = F.try_divide(value / scale - low / scale, high / scale - low / scale)
    bucket = (
        F.when(value < low, -1)
        .when(value > high, _NUM_BUCKETS + 1)
        .when(value == low, 0)
        .when(value == high, _NUM_BUCKETS)
        .when(
            value > low,
            1 + F.zeroifnull(F.floor(finite(fraction) * (_NUM_BUCKETS - 2))),
        )
    )
    return lookup_join(counts, bounds, by, "value", how).withColumn("_slice", bucket)


def _find_row_at_rank(
    counts: DataFrame, by: list[str], rank_fn: RankFunction
) -> DataFrame:
    """Return the row containing each group's target rank, along with the next value."""
    window = Window.partitionBy(*by).orderBy("value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.withColumns(
        {
            "_through": F.sum("weight").over(cumulative_window),
            "_total": F.sum("weight").over(full_window),
            "_next": F.lead("value").over(window),
        }
    )
    cumulative_weight = F.col("_through")
    return ranked.filter(
        rank_fn(F.col("_total")).between(
            cumulative_weight - F.col("weight") + 1, cumulative_weight
        )
    )
