"""A network-wide temperature series that is not biased by locations opening and closing.

A simple mean drops when a mountain station opens. Instead, this module fits a two-way fixed effects
model by least squares: each monthly mean is a month level plus a location offset. Centring each
location on its own mean eliminates the offsets, leaving one normal equation per month. Spark sums
these over locations in one job, so the data collected to the driver grows only with the date range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index, split_month_index
from skyledger.operators.components import connected_components
from skyledger.sources.workspace import pin
from skyledger.weather.observations import compute_monthly_temperatures

_TOLERANCE = 1e-12


def network_temperature_index(days: DataFrame) -> DataFrame:
    """Compute the location count, raw mean and fitted level per year and month.

    Offsets average zero within each connected component of locations linked by shared months.
    """
    spark = days.sparkSession
    mean = F.col("mean_temperature")
    month_idx = F.col("number")
    location_window = Window.partitionBy("location_id").orderBy(month_idx)
    full_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    location_months = pin(
        compute_monthly_temperatures(days)
        .withColumn("number", month_index().cast("bigint"))
        .select(
            "location_id",
            month_idx,
            mean,
            (mean - F.avg(mean).over(full_window)).alias("centred"),
            (1 / F.count("*").over(full_window)).alias("share"),
            F.coalesce(F.lead(month_idx).over(location_window), month_idx).alias(
                "next_number"
            ),
        )
    )
    edges = location_months.select(
        month_idx.alias("a"), F.col("next_number").alias("b")
    ).distinct()
    monthly_pdf = (
        location_months.groupBy(month_idx)
        .agg(
            F.count("*").alias("location_count"),
            F.avg(mean).alias("raw_mean"),
            F.sum("centred").alias("centred"),
            F.sum("share").alias("share"),
            F.sum(mean * F.col("share")).alias("shared_mean"),
        )
        .join(connected_components(edges), month_idx == F.col("node"))
        .toPandas()
        .sort_values("number", ignore_index=True)
    )

    counts = monthly_pdf["location_count"].to_numpy(float)
    apply_overlap = _overlap_operator(
        location_months, monthly_pdf["number"].to_numpy("int64")
    )
    component_ids = np.unique(monthly_pdf["component"], return_inverse=True)[1]

    def apply_normal_matrix(levels: np.ndarray) -> np.ndarray:
        # The last term constrains each component's mean level to zero, preventing rounding drift.
        drift = np.bincount(component_ids, counts * levels) / np.bincount(
            component_ids, counts
        )
        return counts * levels - apply_overlap(levels) + counts * drift[component_ids]

    levels = _conjugate_gradient(
        apply_normal_matrix, monthly_pdf["centred"].to_numpy(float), counts
    )
    # Levels are determined only up to a constant per component; choose it to centre the offsets.
    offsets = monthly_pdf.assign(
        offset=monthly_pdf["shared_mean"] - monthly_pdf["share"] * levels
    )
    component_sums = offsets.groupby("component")[["offset", "share"]].transform("sum")
    monthly_pdf["adjusted_mean"] = (
        levels + component_sums["offset"] / component_sums["share"]
    )

    metric_cols = ["location_count", "raw_mean", "adjusted_mean"]
    schema = "number int, location_count bigint, raw_mean double, adjusted_mean double"
    fitted = spark.createDataFrame(
        pa.Table.from_pandas(monthly_pdf[["number", *metric_cols]]), schema
    )
    return fitted.select(*split_month_index(month_idx), *metric_cols)


def _overlap_operator(
    location_months: DataFrame, numbers: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a linear operator that sums, per month, the mean level of each reporting location.

    A location's series consists of a few contiguous runs, and a sum over a run is the difference of
    two cumulative sums. Only the run boundaries are needed, regardless of the series length.
    """
    months = F.col("months")
    next_months = F.transform(months, lambda month: month + 1)
    starts = F.array_except(months, next_months)
    stops = F.array_except(next_months, months)
    boundaries = F.concat(
        F.transform(
            starts, lambda month: F.struct(month.alias("at"), F.lit(1).alias("sign"))
        ),
        F.transform(
            stops, lambda month: F.struct(month.alias("at"), F.lit(-1).alias("sign"))
        ),
    )
    entries = (
        location_months.groupBy("location_id")
        .agg(F.collect_list("number").alias("months"))
        .select(F.size(months).alias("length"), boundaries.alias("edges"))
        .withColumn("row", F.explode("edges"))
        .withColumn("column", F.explode("edges"))
        .groupBy(F.col("row.at").alias("row"), F.col("column.at").alias("column"))
        .agg(F.sum(F.col("row.sign") * F.col("column.sign") / F.col("length")))
        .toArrow()
    )
    rows, columns = (
        np.searchsorted(numbers, entries[axis].to_numpy()) for axis in (0, 1)
    )

    def apply_overlap(levels: np.ndarray) -> np.ndarray:
        suffix_sums = np.append(np.cumsum(levels[::-1])[::-1], 0)
        deltas = np.bincount(
            rows, entries[2].to_numpy() * suffix_sums[columns], len(levels) + 1
        )
        return np.cumsum(deltas)[:-1]

    return apply_overlap


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient, preconditioned with `diagonal`."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    norm_sq = residual @ direction
    threshold = _TOLERANCE**2 * max(norm_sq, diagonal.sum())
    for _ in range(10 * len(rhs) + 10):
        if not norm_sq > threshold:
            return solution
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution += step * direction
        residual -= step * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + direction * (norm_sq / previous_norm_sq)
    raise ArithmeticError("The monthly levels did not converge")
