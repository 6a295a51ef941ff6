"""Climatological rainy season onset and cessation from daily location data.

Daily rainfall anomalies, relative to the all-year daily mean, are accumulated over the
climatological year. The cumulative anomaly rises in a rainy season and falls in a dry one. Each
segment where the smoothed curve rises is a candidate season, from the preceding trough to the
following peak, so two monsoons are treated as separate seasons
(Dunning, Black and Allan, "The onset and cessation of seasonal rainfall over Africa", 2016).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.windows import sliding_total
from skyledger.weather.observations import filter_non_negative

# Align dates from different years on a non-leap calendar.
_COMMON_YEAR = 2001
_DAYS_PER_YEAR = 365
_YEAR_OFFSETS = [0, _DAYS_PER_YEAR, 2 * _DAYS_PER_YEAR]

# Half-width of the cumulative anomaly smoothing window; shorter dry spells do not end a season.
_SMOOTHING_DAYS = 15


def rainy_seasons(
    days: DataFrame,
    min_contrast: float = 1.5,
    min_score: float = 4,
    max_gap_days: int = 60,
) -> DataFrame:
    """Return each location's `annual_mm` and the start and end day of year of its wettest season.

    Calendar days with no reading in any year are interpolated. A season may cross a year boundary.
    Every location with a reading gets a row, with null dates unless `status` is "seasonal":

    - "incomplete_year": more than `max_gap_days` consecutive days have no reading in any year.
    - "no_season": the wettest period has less than `min_contrast` times the daily rainfall of the
      rest of the year, or exceeds it by less than `min_score` standard errors.
    """
    length = F.col("season_days")
    excess = F.col("gain")
    mean = F.col("annual_mm") / _DAYS_PER_YEAR
    season_mean = mean + F.try_divide(excess, length)
    off_season_mean = mean - F.try_divide(excess, _DAYS_PER_YEAR - length)
    std_error = F.sqrt(F.col("noise") * length * (1 - length / _DAYS_PER_YEAR))
    status = (
        F.when(F.col("longest_gap") > max_gap_days, "incomplete_year")
        .when(
            (season_mean >= min_contrast * off_season_mean)
            & (excess >= min_score * std_error),
            "seasonal",
        )
        .otherwise("no_season")
    )
    season_columns = {
        "start_day": F.col("trough") % _DAYS_PER_YEAR + 1,
        "end_day": (F.col("trough") + length - 1) % _DAYS_PER_YEAR + 1,
        "season_days": length,
    }
    return _find_wettest_period(_compute_daily_climatology(days, max_gap_days)).select(
        "location_id",
        *[
            F.when(status == "seasonal", value).alias(name)
            for name, value in season_columns.items()
        ],
        F.when(status != "incomplete_year", F.col("annual_mm")).alias("annual_mm"),
        status.alias("status"),
    )


def _tasks(days: DataFrame) -> int:
    """Estimate the partition count for season detection.

    Detection processes three climatological years per location, regardless of history length.
    """
    location_count = days.select("location_id").distinct().count()
    task_count = settings.estimate_task_count(
        days.sparkSession, location_count * len(_YEAR_OFFSETS) * _DAYS_PER_YEAR
    )
    return min(task_count, max(location_count, 1))


def _compute_daily_climatology(days: DataFrame, max_gap_days: int) -> DataFrame:
    """Compute mean `rain` for 365 consecutive days per location, with gap and variance statistics.

    `noise` is the sampling variance of a single day's mean. A location with a gap longer than
    `max_gap_days` cannot have a season, so it keeps only observed days and is not interpolated.
    """
    depth = F.col("precipitation_sum")
    day = F.col("day")
    rain = F.col("rain")
    month = F.month("obs_date")
    day_of_month = F.dayofmonth("obs_date")
    day_of_year = (
        F.dayofyear(F.make_date(F.lit(_COMMON_YEAR), month, F.lit(1)))
        + day_of_month
        - 1
    )
    window = Window.partitionBy("location_id").orderBy(day)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count, total, sum_squares = (
        F.sum(name).over(full_window) for name in ("count", "total", "squares")
    )
    next_day = F.coalesce(
        F.lead(day).over(window), F.first(day).over(full_window) + _DAYS_PER_YEAR
    )
    next_rain = F.coalesce(F.lead(rain).over(window), F.first(rain).over(full_window))
    interpolated_rain = rain + (F.col("next_rain") - rain) * F.col("step") / (
        F.col("gap") + 1
    )
    days_to_fill = F.when(F.max("gap").over(full_window) > max_gap_days, 0).otherwise(
        F.col("gap")
    )
    return (
        filter_non_negative(days, "precipitation_sum")
        .filter((month != 2) | (day_of_month != 29))
        .repartition(_tasks(days), "location_id")
        .groupBy("location_id", day_of_year.alias("day"))
        .agg(
            F.avg(depth).alias("rain"),
            F.count("*").alias("count"),
            F.sum(depth).alias("total"),
            F.sum(depth * depth).alias("squares"),
        )
        .withColumns({"gap": next_day - day - 1, "next_rain": next_rain})
        .withColumn(
            "noise",
            F.abs(sum_squares / count - (total / count) ** 2) * _DAYS_PER_YEAR / count,
        )
        .withColumn("to_fill", days_to_fill)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "to_fill")))
        .withColumns({"day": day + F.col("step"), "rain": interpolated_rain})
        .select("location_id", day, rain, "gap", "noise")
    )


def _find_wettest_period(climatology: DataFrame) -> DataFrame:
    """Find each location's largest cumulative anomaly rise (`trough`, `season_days`, `gain`)."""
    day, surplus = F.col("day"), F.col("surplus")
    window = Window.partitionBy("location_id").orderBy(day)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_anomaly = F.sum(F.col("rain") - F.col("mean")).over(cumulative_window)
    lead_surplus = F.lead(surplus, _SMOOTHING_DAYS)
    lag_surplus = F.lag(surplus, _SMOOTHING_DAYS + 1)
    rising_day_count = sliding_total(
        F.count_if("climbs"), window.rowsBetween, -_SMOOTHING_DAYS, _SMOOTHING_DAYS
    )
    segment_window = Window.partitionBy("location_id", "stretch")
    # The year is repeated three times so that seasons starting in the middle year are not truncated.
    starts_in_middle_year = (F.col("trough") - F.col("first_day")).between(
        _DAYS_PER_YEAR, 2 * _DAYS_PER_YEAR - 1
    )
    excess = F.when(
        starts_in_middle_year & (F.col("peak") > F.col("trough")),
        F.col("high") - F.col("low"),
    )
    return (
        climatology.withColumn("lap", F.explode(F.lit(_YEAR_OFFSETS)))
        .withColumn("day", day + F.col("lap"))
        .withColumns(
            {
                "mean": F.avg("rain").over(full_window),
                "first_day": F.min(day).over(full_window),
            }
        )
        .withColumn("surplus", F.rint(cumulative_anomaly * 1e6) / 1e6)
        .withColumn("climbs", lead_surplus.over(window) > lag_surplus.over(window))
        .withColumn("is_dry", rising_day_count == 0)
        .withColumn(
            "stretch",
            F.when(~F.col("is_dry"), F.count_if("is_dry").over(cumulative_window)),
        )
        .withColumn("surplus", F.when(~F.col("is_dry"), surplus))
        .withColumns(
            {
                "low": F.min(surplus).over(segment_window),
                "high": F.max(surplus).over(segment_window),
            }
        )
        .groupBy("location_id", "stretch")
        .agg(
            F.max(F.when(surplus == F.col("low"), day)).alias("trough"),
            F.min(F.when(surplus == F.col("high"), day)).alias("peak"),
            *[
                F.max(name).alias(name)
                for name in "low high first_day mean gap noise".split()
            ],
        )
        .groupBy("location_id")
        .agg(
            F.max_by("trough", excess).alias("trough"),
            F.max_by(F.col("peak") - F.col("trough"), excess).alias("season_days"),
            F.max(excess).alias("gain"),
            (F.max("mean") * _DAYS_PER_YEAR).alias("annual_mm"),
            F.max("gap").alias("longest_gap"),
            F.max("noise").alias("noise"),
        )
    )
