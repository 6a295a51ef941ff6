"""Helpers for adding and cleaning columns beyond what `withColumn` provides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import finite


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent predicate pushdown on it.

    Use this for expensive expressions that are filtered on later. Spark inlines a projected
    expression into every filter that it pushes down, so text would be parsed once per filter and
    again for the result. Filters on a generator's output are not pushed down, while filters on the
    other columns still reach the scan.
    """
    return df.withColumn(name, F.explode(F.array(value)))
