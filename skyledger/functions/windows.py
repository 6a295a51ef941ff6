"""Window expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def sliding_total(
    agg: Column, frame: Callable[[int, int], WindowSpec], lower: int, upper: int
) -> Column:
    """Evaluate a sum or count over `frame(lower, upper)`, e.g. `window.rowsBetween`; 0 if empty.

    Spark recomputes a sliding frame for every row, so this subtracts two running totals instead.
    Use it only on bounded values, since one huge value would degrade the precision of later rows.
    """
    running_total, preceding_total = (
        F.zeroifnull(agg.over(frame(Window.unboundedPreceding, end)))
        for end in (upper, lower - 1)
    )
    return running_total - preceding_total
