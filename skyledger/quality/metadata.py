"""Checks for location metadata problems that silently affect the results of other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES
from skyledger.functions.numbers import SECONDS_PER_HOUR
from skyledger.operators.joins import salted_join
from skyledger.weather.locations import (
    current_locations,
    districts,
    get_valid_locations,
)

_SECONDS_PER_DEGREE = 240
_SECONDS_PER_HALF_DAY = 43_200


def find_metadata_problems(
    locations: DataFrame, max_clock_error_hours: float = 4
) -> DataFrame:
    """Validate each location's current record and return one row per (location_id, problem).

    - `no_name`: excluded from all district reports.
    - `name_variant`: another district's name differs only in case or surrounding spaces.
    - `no_elevation`, `no_position`, `swapped_position`: excluded from the spatial analyses.
    - `shared_position`: another location has identical coordinates.
    - `clock_mismatch`: the UTC offset is far from solar time at that longitude.
    """
    abs_latitude = F.abs("latitude")
    abs_longitude = F.abs("longitude")
    has_valid_coordinates = (abs_latitude <= 90) & (abs_longitude <= 180)
    solar_time_offset = (
        F.col("utc_offset_seconds") - F.col("longitude") * _SECONDS_PER_DEGREE
    )
    clock_error = F.abs(
        F.pmod(
            solar_time_offset + _SECONDS_PER_HALF_DAY, F.lit(2 * _SECONDS_PER_HALF_DAY)
        )
        - _SECONDS_PER_HALF_DAY
    )
    has_clock_mismatch = clock_error > max_clock_error_hours * SECONDS_PER_HOUR
    problems = F.array(
        F.when(F.col("city_name").isNull(), "no_name"),
        F.when(F.col("elevation").isNull(), "no_elevation"),
        F.when(has_valid_coordinates, F.when(has_clock_mismatch, "clock_mismatch"))
        .when((abs_longitude <= 90) & (abs_latitude <= 180), "swapped_position")
        .otherwise("no_position"),
    )
    columns = ["city_name", "elevation", "latitude", "longitude", "utc_offset_seconds"]
    row_level_problems = current_locations(locations, *columns).select(
        "location_id", F.explode(problems)
    )

    normalized_districts = districts(locations).withColumn(
        "folded", F.lower(F.trim("district"))
    )
    return (
        row_level_problems.toDF("location_id", "problem")
        .dropna()
        .union(
            _find_conflicts(
                normalized_districts, ["folded"], "district", "name_variant"
            )
        )
        .union(
            _find_conflicts(
                get_valid_locations(locations),
                list(AXES),
                "location_id",
                "shared_position",
            )
        )
    )


def _find_conflicts(
    df: DataFrame, key_cols: list[str], value_col: str, problem: str
) -> DataFrame:
    """Return locations that match another location on `key_cols` but differ in `value_col`."""
    groups = df.groupBy(*key_cols).agg(
        (F.min(value_col) < F.max(value_col)).alias("mixed")
    )
    conflicts = salted_join(df, groups.filter("mixed"), key_cols, "location_id")
    return conflicts.select("location_id", F.lit(problem).alias("problem"))
