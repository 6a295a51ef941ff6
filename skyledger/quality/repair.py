"""Repairs observation errors that have an unambiguous correction.

The reports use raw ids, dates and readings, so malformed rows are dropped or distort averages.
The repaired table keeps the columns of `observations` and is a drop-in replacement for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import real_date
from skyledger.functions.numbers import finite
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.operators.joins import lookup_join
from skyledger.quality.validation import NON_NEGATIVE_MEASURES
from skyledger.sources.workspace import pin

# Sentinel value that data loggers write for a failed measurement.
ERROR_CODE = -1

# Regex rules that convert alternative date formats to M/D/YYYY: ISO, trailing time and day-first.
_DATE_REWRITE_RULES = (
    (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$2/$3/$1"),
    (r"\A([0-9/]+) [0-9:]+\z", "$1"),
    (r"\A(1[3-9]|[23][0-9])/([0-9]{1,2})/", "$2/$1/"),
)


def repair_observations(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return all observations, repaired where possible, with overwritten values in `replaced`.

    - An unmatched id is stripped of spaces, leading zeros and a trailing `.0`, if it then matches.
    - An invalid date is normalised, if it is valid in another common format.
    - Minimum and maximum temperatures are swapped if the minimum is greater.
    - A mean above the maximum is converted from Fahrenheit, if it then falls in the day's range.
    - The error code is replaced with null.
    """
    aliases_df = pin(_find_id_aliases(observations, locations))
    df = lookup_join(observations, aliases_df, ["location_id"], "row_no", "left")
    df = with_column_no_pushdown(df, "respelt", _normalise_invalid_date(F.col("date")))
    normalised_date = F.col("respelt")
    repairs = {
        "location_id": F.coalesce("listed_id", "location_id"),
        "date": F.when(
            real_date(normalised_date).isNotNull(), normalised_date
        ).otherwise(F.col("date")),
        **_repair_temperatures(),
        **{name: F.nullif(name, F.lit(ERROR_CODE)) for name in NON_NEGATIVE_MEASURES},
    }
    df = df.withColumns({"given": F.struct(*repairs), **repairs})
    old_values = [
        F.nullif(F.col("given")[name], F.col(name)).alias(name) for name in repairs
    ]
    return df.select(*observations.columns, F.struct(*old_values).alias("replaced"))


def build_repair_log(repaired_df: DataFrame) -> DataFrame:
    """Return (row_no, column_name, old_value, new_value) per change, with values as strings."""
    names = repaired_df.schema["replaced"].dataType.names
    stack_args = []
    for name in names:
        stack_args += [
            F.lit(name),
            F.col("replaced")[name].cast("string"),
            F.col(name).cast("string"),
        ]
    changes = F.stack(F.lit(len(names)), *stack_args).alias(
        "column_name", "old_value", "new_value"
    )
    changed_df = repaired_df.filter(
        F.greatest(*[F.col("replaced")[name].isNotNull() for name in names])
    )
    return changed_df.select("row_no", changes).filter(F.col("old_value").isNotNull())


def _find_id_aliases(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Map each unmatched observation id that normalises to a known id to that `listed_id`."""
    known_ids_df = locations.select("location_id").distinct()
    normalised_id = F.regexp_replace(F.trim("location_id"), r"\A0+(?=[0-9])|\.0\z", "")
    return (
        observations.select("location_id")
        .distinct()
        .join(known_ids_df, "location_id", "left_anti")
        .withColumn("listed_id", normalised_id)
        .join(known_ids_df.toDF("listed_id"), "listed_id", "left_semi")
    )


def _normalise_invalid_date(raw_date: Column) -> Column:
    """Apply the rewrite rules to an invalid date string; return null if it is already valid."""
    normalised = raw_date
    for pattern, replacement in _DATE_REWRITE_RULES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.when(real_date(raw_date).isNull(), normalised)


def _repair_temperatures() -> dict[str, Column]:
    t_min, t_mean, t_max = (
        F.col(f"temperature_2m_{stat}") for stat in ("min", "mean", "max")
    )
    is_swapped = finite(t_min) > finite(t_max)
    t_min, t_max = F.when(is_swapped, t_max).otherwise(t_min), F.when(
        is_swapped, t_min
    ).otherwise(t_max)
    celsius = F.round((t_mean - 32) / 1.8, 2)
    is_fahrenheit = (t_mean > finite(t_max)) & celsius.between(finite(t_min), t_max)
    return {
        "temperature_2m_min": t_min,
        "temperature_2m_max": t_max,
        "temperature_2m_mean": F.when(is_fahrenheit, celsius).otherwise(t_mean),
    }
