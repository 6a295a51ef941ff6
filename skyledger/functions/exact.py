"""Fixed-point sums and means that are exact to six decimal places.

Floating-point sums depend on summation order, so a tie between two months, or a mean on a
two-decimal rounding boundary, can resolve differently between runs. Summing Spark decimals is
deterministic but takes four times as long. Instead, each value is split into whole units and
millionths. Both parts are integers that sum exactly in primitive aggregation buffers, and
decimal arithmetic runs only once per group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000.0


def whole_part(value: Column) -> Column:
    """Return the nearest integer as a double."""
    return F.rint(value)


def millionths_part(value: Column) -> Column:
    """Return a finite value minus its `whole_part`, in millionths.

    The value is rounded to six decimal places, half away from zero.
    """
    whole = whole_part(value)
    remainder = (value - whole) * MILLION
    is_safe_to_round = F.abs(remainder - F.rint(remainder)) < 0.49
    remainder = F.when(is_safe_to_round, remainder).otherwise(
        (F.round(value, 6) - whole) * MILLION
    )
    return F.rint(remainder).cast("bigint")


def to_millionths(value: Column) -> Column:
    """Convert a finite value to integer millionths, stored as a double (exact below 9e9)."""
    return whole_part(value) * MILLION + millionths_part(value)


def exact_ratio(
    whole_sum: Column, millionths_sum: Column, count: Column, scale: int | None = None
) -> Column:
    """Divide the summed parts by `count` and return the nearest double.

    If `scale` is set, round half away from zero to that many decimal places. Equal ratios give
    equal doubles. A sum beyond 1e17 has no fractional precision left and falls back to
    floating-point division.
    """
    fraction = millionths_sum.cast("decimal(19,0)") * F.lit(Decimal("0.000001"))
    total = (whole_sum.try_cast("decimal(17,0)") + fraction).cast("decimal(24,6)")
    quotient = F.try_divide(total, count.cast("decimal(13,0)"))
    if scale is not None:
        quotient = F.round(quotient, scale)
    return F.coalesce(quotient.cast("double"), F.try_divide(whole_sum, count))
