"""Empirical orthogonal function (EOF) analysis of monthly temperature anomalies.

The location-by-month matrix is tall and skinny. Spark sums its small month-by-month Gram matrix
over locations, and the eigenvectors give the temporal components. Spatial loadings come from
projecting each location onto them, so the data collected to the driver does not grow with the
number of locations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index, split_month_index
from skyledger.sources.workspace import pin
from skyledger.weather.observations import compute_monthly_temperatures

_CELLS_PER_BLOCK = 2_000_000
_EPSILON = np.finfo(float).eps


def temperature_patterns(
    days: DataFrame, num_patterns: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return each pattern's `loading` per location and its `strength` per year and month.

    An anomaly is a monthly mean minus the location's average for that calendar month, or 0 if
    missing. Loadings have unit norm and their largest-magnitude entry is positive; loading times
    strength is the pattern's contribution to an anomaly. Low-rank data yields fewer patterns.
    """
    mean = F.col("mean_temperature")
    anomaly = F.col("anomaly")
    climatology = F.avg(mean).over(Window.partitionBy("location_id", "month"))
    derived_cols = {"number": month_index(), "anomaly": mean - climatology}
    anomalies = pin(
        compute_monthly_temperatures(days)
        .withColumns(derived_cols)
        .drop("year", "month")
    )
    components = days.sparkSession.createDataFrame(
        _compute_temporal_components(anomalies, num_patterns)
    )
    loadings = pin(
        anomalies.join(F.broadcast(components), "number")
        .groupBy("pattern", "location_id", "variance_share")
        .agg(F.sum(anomaly * F.col("course") / F.col("size")).alias("loading"))
    )
    sign = F.signum(F.max_by("loading", F.abs("loading"))).alias("sign")
    signs = F.broadcast(pin(loadings.groupBy("pattern").agg(sign)))
    loading = (F.col("loading") * F.col("sign")).alias("loading")
    strength = (F.col("course") * F.col("size") * F.col("sign")).alias("strength")
    year_month_cols = split_month_index(F.col("number"))
    return (
        loadings.join(signs, "pattern").select(
            "pattern", "location_id", loading, "variance_share"
        ),
        components.join(signs, "pattern").select("pattern", *year_month_cols, strength),
    )


def _compute_temporal_components(anomalies: DataFrame, num_patterns: int) -> pa.Table:
    """Return the leading temporal components, with one row per pattern and month.

    `course` is the unit eigenvector entry, `size` the singular value, and `variance_share` the
    explained variance ratio.
    """
    sum_squares = F.sum(F.col("mean_temperature") ** 2).alias("squares")
    months = anomalies.groupBy("number").agg(sum_squares).toArrow().sort_by("number")
    month_indices = months["number"].to_numpy()
    series = anomalies.groupBy("location_id").agg(
        F.collect_list(F.struct("number", "anomaly"))
    )
    partial_sums = series.mapInArrow(
        partial(_compute_cross_products, numbers=month_indices),
        "cell bigint, value double",
    )
    gram_entries = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.zeros((len(month_indices), len(month_indices)))
    gram.flat[gram_entries["cell"].to_numpy()] = gram_entries["value"].to_numpy()

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # Eigenvalues up to this tolerance may be rounding error from the Gram matrix or the anomalies.
    tolerance = (
        100
        * _EPSILON
        * (gram.trace() + 10 * _EPSILON * months["squares"].to_numpy().sum())
    )
    leading = np.flatnonzero(eigenvalues > tolerance)[::-1][:num_patterns]
    per_pattern = {
        "pattern": np.arange(1, len(leading) + 1, dtype=np.int32),
        "size": np.sqrt(eigenvalues[leading]),
        "variance_share": eigenvalues[leading] / gram.trace(),
    }
    per_month = {
        "number": np.tile(month_indices, len(leading)),
        "course": eigenvectors[:, leading].T.ravel(),
    }
    repeated = {
        name: values.repeat(len(month_indices)) for name, values in per_pattern.items()
    }
    return pa.table(repeated | per_month)


def _compute_cross_products(
    batches: Iterable[pa.RecordBatch], numbers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(numbers), len(numbers)))
    block_size = _CELLS_PER_BLOCK // max(len(numbers), 1)
    for batch in batches:
        for block in (
            batch[1][start : start + block_size]
            for start in range(0, len(batch), block_size)
        ):
            months, anomalies = (
                field.to_numpy() for field in block.flatten().flatten()
            )
            rows = np.arange(len(block)).repeat(pc.list_value_length(block))
            matrix = np.zeros((len(block), len(numbers)))
            matrix[rows, np.searchsorted(numbers, months)] = anomalies
            gram += matrix.T @ matrix
    nonzero_indices = np.flatnonzero(gram)
    yield pa.record_batch(
        {"cell": nonzero_indices, "value": gram.ravel()[nonzero_indices]}
    )
