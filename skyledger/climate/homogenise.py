"""Detect and correct persistent temperature shifts caused by moved or replaced thermometers.

Weather affects neighbouring locations alike, while an instrument change affects only one. The
monthly difference between a location and a neighbour is therefore nearly constant, with a step
wherever either instrument changes. A breakpoint is attributed to a location when it appears against
most of its neighbours. This follows the pairwise approach of Menne and Williams, "Homogenization of
temperature series via pairwise comparisons" (2009).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index, split_month_index
from skyledger.functions.windows import sliding_total
from skyledger.operators.joins import lookup_join, salted_join
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.quality.validation import COLDEST, HOTTEST
from skyledger.sources.workspace import pin
from skyledger.weather.locations import get_valid_locations
from skyledger.weather.observations import compute_monthly_temperatures

_PAIR_KEYS = ["location_id", "neighbour_id"]

# Minimum uncertainty of a monthly mean in degrees Celsius, however low the observed variance is.
_NOISE_FLOOR = 0.05


@dataclass(frozen=True)
class ShiftDetectionConfig:
    """Thresholds for shift detection.

    A location is compared with its nearest `neighbours`. Those with enough overlapping months on
    both sides of a date serve as reference series (counted in `witnesses`), and a majority of them
    must reach a t statistic of `min_score`. Shifts below `min_shift` degrees Celsius are ignored.
    """

    neighbours: int = 10
    max_distance_km: float = 300
    min_witnesses: int = 2
    months_per_side: int = 24
    min_months_per_side: int = 6
    min_months_apart: int = 12
    min_score: float = 5
    min_shift: float = 0.5


def build_monthly_series(days: DataFrame) -> DataFrame:
    """Materialise monthly means per location for reuse, excluding invalid daily means.

    One day in Fahrenheit would otherwise bias a monthly mean by as much as a real shift does.
    """
    mean, low, high = (
        F.col(f"temperature_2m_{stat}") for stat in ("mean", "min", "max")
    )
    outside_extremes = ((mean > low) & (mean > high)) | ((mean < low) & (mean < high))
    valid_mean = F.when(
        outside_extremes | ~mean.between(COLDEST, HOTTEST), None
    ).otherwise(mean)
    monthly_df = compute_monthly_temperatures(
        days.withColumn("temperature_2m_mean", valid_mean)
    )
    return pin(
        monthly_df.select(
            "location_id", month_index().alias("number"), "mean_temperature"
        )
    )


def find_shifts(
    series: DataFrame,
    locations: DataFrame,
    config: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> DataFrame:
    """Return each shift's location, first affected year and month, size, score and reference count."""
    differences = pin(_compute_neighbour_differences(series, locations, config))
    return _select_shifts(
        differences, _compute_shift_scores(differences, config), config
    )


def homogenise(
    series: DataFrame,
    locations: DataFrame,
    config: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> DataFrame:
    """Return every monthly mean, both raw and adjusted to the location's current instrument.

    `status` is "examined", or the reason a location was skipped: "no_position" (no valid
    coordinates), "too_short" (no date has enough months on both sides) or "no_witnesses" (too few
    reference neighbours). Skipped locations have a null `adjustment` and unchanged temperatures.
    """
    differences = pin(_compute_neighbour_differences(series, locations, config))
    scores = pin(_compute_shift_scores(differences, config))
    shifts = _select_shifts(differences, scores, config)
    indexed_shifts = shifts.select(
        "location_id", month_index().alias("number"), "shift"
    )
    scored_locations = scores.select(
        "location_id", F.lit(True).alias("examined")
    ).distinct()
    valid_locations = get_valid_locations(locations).select(
        "location_id", F.lit(True).alias("placed")
    )

    desc_window = Window.partitionBy("location_id").orderBy(F.desc("number"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        F.when(F.col("examined"), "examined")
        .when(F.col("placed").isNull(), "no_position")
        .when(
            F.count("*").over(full_window) < 2 * config.min_months_per_side, "too_short"
        )
        .otherwise("no_witnesses")
    )
    adjustment = F.zeroifnull(
        F.sum("shift").over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        series.join(indexed_shifts, ["location_id", "number"], "left")
        .join(scored_locations, "location_id", "left")
        .join(valid_locations, "location_id", "left")
        .select(
            "location_id",
            *split_month_index(F.col("number")),
            F.col("mean_temperature").alias("raw_temperature"),
            F.when(F.col("examined"), adjustment).alias("adjustment"),
            (F.col("mean_temperature") + adjustment).alias("adjusted_temperature"),
            "shift",
            status.alias("status"),
        )
    )


def _select_shifts(
    differences: DataFrame, scores: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Estimate the shift at each local score peak and keep those that meet the thresholds."""
    min_gap = config.min_months_apart
    peak_window = (
        Window.partitionBy("location_id")
        .orderBy("number")
        .rangeBetween(1 - min_gap, min_gap - 1)
    )
    sort_key = F.struct(F.abs("score"), "number")
    peaks = scores.withColumn("is_peak", sort_key == F.max(sort_key).over(peak_window))
    breakpoints = pin(
        peaks.filter(F.col("is_peak") & (F.abs("score") >= config.min_score))
    )
    shifts = _estimate_shift_sizes(differences, breakpoints).filter(
        F.abs("shift") >= config.min_shift
    )
    year_month_cols = split_month_index(F.col("number"))
    return shifts.select("location_id", *year_month_cols, "shift", "score", "witnesses")


def _compute_neighbour_differences(
    series: DataFrame, locations: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Compute each location's monthly mean minus that of each nearest neighbour with enough data."""
    month_counts = series.groupBy("location_id").count()
    eligible = month_counts.filter(F.col("count") >= 2 * config.min_months_per_side)
    valid_locations = get_valid_locations(locations).join(
        eligible, "location_id", "left_semi"
    )
    nearest = find_nearest_neighbours(valid_locations, "location_id", config.neighbours)
    pairs = pin(
        nearest.filter(F.col("distance_m") <= config.max_distance_km * 1000).select(
            *_PAIR_KEYS
        )
    )
    neighbour_series = series.toDF("neighbour_id", "number", "theirs")
    return (
        salted_join(pairs, neighbour_series, ["neighbour_id"], "location_id")
        .join(series, ["location_id", "number"])
        .select(
            *_PAIR_KEYS,
            "number",
            (F.col("mean_temperature") - F.col("theirs")).alias("difference"),
        )
    )


def _compute_shift_scores(
    differences: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Compute the majority two-sample t statistic for months with enough reference neighbours."""
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("number")
    n_before, mean_before, sse_before = _window_stats(
        pair_window, -config.months_per_side, -1
    )
    n_after, mean_after, sse_after = _window_stats(
        pair_window, 0, config.months_per_side - 1
    )
    pooled_variance = F.try_divide(
        F.abs(sse_before + sse_after), n_before + n_after - 2
    )
    stddev = F.greatest(F.sqrt(pooled_variance), F.lit(_NOISE_FLOOR))
    score = (
        (mean_after - mean_before)
        / stddev
        * F.sqrt(n_before * n_after / (n_before + n_after))
    )
    has_enough_months = F.least(n_before, n_after) >= config.min_months_per_side
    return (
        differences.repartition("location_id")
        .withColumn("score", F.when(has_enough_months, score))
        .filter(F.col("score").isNotNull())
        .groupBy("location_id", "number")
        .agg(F.sort_array(F.collect_list("score")).alias("scores"))
        .withColumns(
            {"score": _majority_score(F.col("scores")), "witnesses": F.size("scores")}
        )
        .filter(F.col("witnesses") >= config.min_witnesses)
        .select("location_id", "number", "score", "witnesses")
    )


def _window_stats(
    window: WindowSpec, start: int, end: int
) -> tuple[Column, Column, Column]:
    """Return count, mean and sum of squared deviations of `difference` in rows `start` to `end`."""
    difference = F.col("difference")
    count, total, sum_squares = (
        sliding_total(aggregate, window.rowsBetween, start, end)
        for aggregate in (
            F.count("*"),
            F.sum(difference),
            F.sum(difference * difference),
        )
    )
    mean = F.try_divide(total, count)
    return count, mean, sum_squares - total * mean


def _majority_score(sorted_scores: Column) -> Column:
    """Return the most extreme score that a strict majority reach with the same sign, else 0."""
    lower = F.get(sorted_scores, F.shiftright(F.size(sorted_scores) - 1, 1))
    upper = F.get(sorted_scores, F.shiftright(F.size(sorted_scores), 1))
    return F.when(lower > 0, lower).when(upper < 0, upper).otherwise(0.0)


def _estimate_shift_sizes(differences: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Estimate each shift from the adjacent segments where neither location has another break."""
    location_breaks = pin(
        breakpoints.groupBy("location_id").agg(F.collect_list("number").alias("own"))
    )
    neighbour_breaks = location_breaks.toDF("neighbour_id", "theirs")

    def get_last_break(column: str) -> Column:
        return F.array_max(
            F.filter(column, lambda start: start <= F.col("number"))
        ).alias(column)

    # The join key can be skewed: among co-located sites, a few are neighbours of all the others.
    diffs_with_breaks = differences.join(location_breaks, "location_id")
    segments = (
        lookup_join(
            diffs_with_breaks, neighbour_breaks, ["neighbour_id"], "location_id", "left"
        )
        .select(
            *_PAIR_KEYS, get_last_break("own"), get_last_break("theirs"), "difference"
        )
        .repartition("location_id")
        .groupBy(*_PAIR_KEYS, "theirs", "own")
        .agg(F.avg("difference").alias("level"))
    )
    neighbour_segment_window = Window.partitionBy(*_PAIR_KEYS, "theirs").orderBy("own")
    step = F.col("level") - F.lag("level").over(neighbour_segment_window)
    shift_sizes = (
        segments.withColumn("step", step)
        .groupBy("location_id", F.col("own").alias("number"))
        .agg(F.median("step").alias("shift"))
    )
    return breakpoints.join(shift_sizes, ["location_id", "number"])
