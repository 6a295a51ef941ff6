"""Cleaning, parsing and safe arithmetic for measured values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# An optional minus sign, an integer part and an optional fractional part.
PLAIN_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison rejects both.
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part, total) * 100


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by `divisor` and round up, without floating-point error."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def is_plain_decimal(text: Column) -> Column:
    """Check whether text is a number with no plus sign, exponent, unit or whitespace."""
    return text.rlike(rf"\A{PLAIN_DECIMAL}\z")


def all_blank_or_plain_decimal(fields: list[Column]) -> Column:
    """Check in one regex match that every field is empty or a plain decimal. Assumes no nulls."""
    pattern = ",".join([f"(?:{PLAIN_DECIMAL})?"] * len(fields))
    return F.concat_ws(",", *fields).rlike(rf"\A{pattern}\z")


def parse_or_fail(text: Column, dtype: str, label: str) -> Column:
    """Cast text to the numeric type `dtype`. Blanks become null; invalid values fail the job.

    Spark's CSV reader would silently turn invalid values into nulls, understating totals.
    """
    error_msg = F.concat(F.lit(f"{label} is not a valid {dtype}: "), text)
    return F.coalesce(
        text.try_cast(dtype), F.when(F.trim(text) != "", F.raise_error(error_msg))
    )
