"""Multivariate anomaly detection on observations, relative to each calendar month's norms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.clouds import (
    STATS_FIELDS,
    MultivariateStats,
    collect_group_stats,
)
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.schemas import MEASURES
from skyledger.weather.observations import filter_valid_dates

_NORMS_SCHEMA = pa.schema(
    {"month": pa.int32(), **STATS_FIELDS, "covariances": STATS_FIELDS["factor"]}
)
_TRIL_INDICES = np.tril_indices(len(MEASURES))
_PARAMETERS = [
    *[f"mean_{column}" for column in range(len(MEASURES))],
    *[f"weight_{row}_{column}" for row, column in zip(*_TRIL_INDICES)],
]
_TRANSFORMS_SCHEMA = pa.schema(
    [
        ("month", pa.int32()),
        *[pa.field(name, pa.float64(), nullable=False) for name in _PARAMETERS],
    ]
)


def compute_monthly_norms(observations: DataFrame) -> DataFrame:
    """Compute the means and covariance matrix for each calendar month, in `MEASURES` order.

    Scoring uses the matrix's `factor`, which stays accurate when the matrix loses precision.
    """
    monthly_stats = collect_group_stats(
        _drop_incomplete_rows(observations), ["month"], MEASURES
    )
    norms = []
    for (month,), stats in monthly_stats.items():
        scatter_matrix = stats.factor.T @ stats.factor
        covariances = (
            (scatter_matrix / (stats.count - 1)).tolist() if stats.count > 1 else None
        )
        norms.append({"month": month, **stats.record(), "covariances": covariances})
    return observations.sparkSession.createDataFrame(
        pa.Table.from_pylist(norms, _NORMS_SCHEMA)
    )


def detect_anomalies(
    observations: DataFrame, norms: DataFrame, min_score: float = 30
) -> DataFrame:
    """Return rows whose squared Mahalanobis distance from the monthly mean exceeds `min_score`.

    Months with a singular covariance matrix are skipped.
    """
    transforms = []
    for norm in norms.collect():
        stats = MultivariateStats.of_record(norm.asDict())
        if stats.spans(len(MEASURES)):
            whitening_matrix = np.sqrt(stats.count - 1) * np.linalg.inv(stats.factor).T
            values = [norm.month, *stats.means, *whitening_matrix[_TRIL_INDICES]]
            transforms.append(dict(zip(_TRANSFORMS_SCHEMA.names, values)))
    spark = observations.sparkSession
    transforms_df = spark.createDataFrame(
        pa.Table.from_pylist(transforms, _TRANSFORMS_SCHEMA)
    )

    # Expand the distance term by term so that whole-stage codegen fuses it with the scan.
    deviations = [f"({name} - mean_{column})" for column, name in enumerate(MEASURES)]
    components = [
        " + ".join(
            f"weight_{row}_{column} * {deviations[column]}" for column in range(row + 1)
        )
        for row in range(len(MEASURES))
    ]
    score = F.expr(" + ".join(f"pow({component}, 2)" for component in components))
    joined = _drop_incomplete_rows(observations).join(
        F.broadcast(transforms_df), "month"
    )
    scored = with_column_no_pushdown(joined, "score", score).filter(
        F.col("score") > min_score
    )
    return scored.select("row_no", "location_id", "obs_date", "score")


def _drop_incomplete_rows(observations: DataFrame) -> DataFrame:
    return filter_valid_dates(observations).dropna(subset=list(MEASURES))
