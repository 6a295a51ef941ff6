"""Rain set against evapotranspiration over location-days: drought, runoff and irrigation need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.dates import month_index
from skyledger.weather.observations import with_year_month, filter_non_negative

_GAIN = "precipitation_sum"
_LOSS = "evapotranspiration"


def drought_index(
    days: DataFrame, months: int = 3, min_days: int = 20, min_peers: int = 4
) -> DataFrame:
    """Compute each trailing mean water balance's percentile among the same season of all years.

    A low percentile indicates dry conditions. Every month in the trailing window must have at
    least `min_days` valid days.
    """

    def sum_balance_part(extract_part) -> Column:
        return F.sum(extract_part(F.col(_GAIN)) - extract_part(F.col(_LOSS)))

    monthly_totals = (
        _filter_valid_balance_days(days)
        .groupBy("location_id", "year", "month")
        .agg(
            sum_balance_part(exact.whole_part).alias("wholes"),
            sum_balance_part(exact.millionths_part).alias("millionths"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn("number", month_index())
    )
    trailing_window = (
        Window.partitionBy("location_id").orderBy("number").rangeBetween(1 - months, 0)
    )
    sums = {
        name: F.sum(name).over(trailing_window)
        for name in ("wholes", "millionths", "days")
    }
    balances = (
        monthly_totals.withColumns(
            {**sums, "months": F.count("*").over(trailing_window)}
        )
        .filter(F.col("months") == months)
        .withColumn("mean_balance", exact.exact_ratio(*map(F.col, sums)))
    )
    peer_window = Window.partitionBy("location_id", "month").orderBy("mean_balance")
    full_window = peer_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_years = F.count("*").over(full_window)
    count_below = F.rank().over(peer_window) - 1
    count_at_or_below = F.count("*").over(peer_window)
    return balances.select(
        "location_id",
        "year",
        "month",
        "mean_balance",
        peer_years.cast("int").alias("peer_years"),
        (50 * (count_below + count_at_or_below) / peer_years).alias(
            "balance_percentile"
        ),
    ).filter(F.col("peer_years") >= min_peers)


def soil_water_balance(days: DataFrame, capacity_mm: float = 100) -> DataFrame:
    """Compute monthly runoff, deficit and ending storage with a soil bucket model that starts full.

    Each day depends on the previous state, so each location's history is folded in date order.
    The fold uses integer millionths of a millimetre to stay exact, and its length is bounded by
    the number of calendar days.
    """
    zero = F.lit(0.0)
    capacity = F.lit(float(round(capacity_mm * exact.MILLION)))

    def build_state(
        storage: Column, runoff: Column = zero, deficit: Column = zero
    ) -> Column:
        return F.struct(
            storage.alias("store"), runoff.alias("runoff"), deficit.alias("deficit")
        )

    def apply_day(state: Column, day: Column) -> Column:
        level = state["store"] + day["change"]
        return build_state(
            F.least(F.greatest(level, zero), capacity),
            state["runoff"] + F.greatest(level - capacity, zero),
            state["deficit"] + F.greatest(-level, zero),
        )

    def append_month_state(states: Column, month: Column) -> Column:
        initial_state = build_state(F.element_at(states, -1)["store"])
        return F.concat(
            states, F.array(F.aggregate(month["days"], initial_state, apply_day))
        )

    net_change = exact.to_millionths(F.col(_GAIN)) - exact.to_millionths(F.col(_LOSS))
    histories = (
        _filter_valid_balance_days(days)
        .select("location_id", "year", "month", "obs_date", net_change.alias("change"))
        .repartition("location_id")
        .groupBy("location_id", "year", "month")
        .agg(F.sort_array(F.collect_list(F.struct("obs_date", "change"))).alias("days"))
        .groupBy("location_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("year", "month", "days"))).alias(
                "months"
            )
        )
    )
    month_end_states = F.aggregate(
        "months", F.array(build_state(capacity)), append_month_state
    )
    monthly_results = F.arrays_zip(
        "months", F.slice(month_end_states, 2, F.size("months")).alias("closing")
    )
    return histories.select("location_id", F.inline(monthly_results)).select(
        "location_id",
        "months.year",
        "months.month",
        F.size("months.days").alias("days_used"),
        (F.col("closing.runoff") / exact.MILLION).alias("runoff_mm"),
        (F.col("closing.deficit") / exact.MILLION).alias("deficit_mm"),
        (F.col("closing.store") / exact.MILLION).alias("end_store_mm"),
    )


def _filter_valid_balance_days(days: DataFrame) -> DataFrame:
    return with_year_month(filter_non_negative(days, _GAIN, _LOSS))
