"""Training and scoring of linear models on raw readings, with evaluation against a baseline."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import write_records, write_table

log = logging.getLogger(__name__)

# The physically plausible range of each input. Out-of-range readings are error codes or use the
# wrong unit, so models treat them as missing.
PLAUSIBLE_RANGES = {
    "precipitation_hours": (0, 24),
    "temperature_2m_mean": (-90, 50),
    "temperature_2m_max": (-90, 60),
    "evapotranspiration": (0, 30),
    "shortwave_radiation": (0, 50),
    "sunshine_duration": (0, 86_400),
    "daylight_duration": (0, 86_400),
    "wind_speed_max": (0, 410),
    "relative_humidity": (0, 100),
    "sea_level_pressure": (850, 1_100),
    "cloud_cover": (0, 8),
}

# Two annual harmonics give a smooth seasonality that generalises to months unseen in training.
SEASON_TERMS = (
    "sin(month * pi() / 6)",
    "cos(month * pi() / 6)",
    "sin(month * pi() / 3)",
    "cos(month * pi() / 3)",
)

# Just enough regularisation to handle constant or collinear features.
_REG_PARAM = 1e-4

# A label's influence on the fit is capped at this many interdecile ranges from the median.
_FULL_WEIGHT_SPANS = 3

_MODEL_SCHEMA = pa.schema(
    {
        "fills": pa.map_(pa.string(), pa.float64()),
        "weights": pa.map_(pa.string(), pa.float64()),
        "intercept": pa.float64(),
        "logistic": pa.bool_(),
        "baseline": pa.float64(),
    }
)


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model's features and type.

    The features are the `inputs`, with missing values imputed by training means, and the SQL
    `terms`, which may reference any column and each input's 0/1 indicator `<input>_missing`.
    """

    inputs: Sequence[str]
    terms: Sequence[str]
    logistic: bool = False


def train(df: DataFrame, spec: ModelSpec, path: str) -> None:
    """Fit `spec` to the `label` column with MLlib, and save the model as a one-row table.

    The output is a regular table with everything needed for scoring, and is empty if there are no
    training rows. Labels are never modified or dropped, but linear regression downweights extreme
    outliers, as in Huber loss, so that an error code such as 999 cannot dominate the fit.
    """
    mean_exprs = [F.avg(_null_if_implausible(name)) for name in spec.inputs]
    deciles = F.percentile_approx("label", [0.1, 0.5, 0.9], 1000)
    baseline, deciles, *means = df.agg(F.avg("label"), deciles, *mean_exprs).first()
    fill_values = {name: mean or 0.0 for name, mean in zip(spec.inputs, means)}
    models = []
    if baseline is not None:
        weight = F.lit(1.0) if spec.logistic else _robust_weight(*deciles)
        models = [
            _fit_model(df.withColumn("weight", weight), spec, fill_values)
            | {"baseline": baseline}
        ]
    write_records(df.sparkSession, models, _MODEL_SCHEMA, path)


def apply_saved_model(df: DataFrame, path: str) -> DataFrame:
    """Add a saved model's `prediction` and its `baseline`, the mean training label.

    The model is applied as a native column expression, so scoring uses codegen and also supports
    streaming DataFrames. A model that had no training rows raises an error on the first row scored.
    """
    model = df.sparkSession.read.parquet(path).first()
    if model is None:
        error_expr = F.raise_error(f"The model in {path} had no rows to train on").cast(
            "double"
        )
        return df.withColumns({"prediction": error_expr, "baseline": error_expr})
    weighted_terms = [
        F.expr(term) * weight for term, weight in sorted(model.weights.items())
    ]
    score = sum(weighted_terms, F.lit(model.intercept))
    prediction = 1 / (1 + F.exp(-score)) if model.logistic else score
    return _impute_missing(df.withColumn("_given", F.struct("*")), model.fills).select(
        "_given.*",
        prediction.alias("prediction"),
        F.lit(model.baseline).alias("baseline"),
    )


def report_error_metrics(
    scored: DataFrame,
    actual: Column,
    prediction_col: str,
    path: str,
    squared: bool = False,
) -> None:
    """Write and log the mean error of the model and `baseline` where `actual` is not null."""

    def mean_error(col_name: str) -> Column:
        abs_error = F.abs(F.col(col_name) - actual)
        return F.avg(abs_error * abs_error if squared else abs_error)

    metrics = scored.agg(
        F.lit("mean_squared_error" if squared else "mean_absolute_error").alias(
            "metric"
        ),
        F.count(actual).alias("tested_rows"),
        mean_error(prediction_col).alias("model_error"),
        mean_error("baseline").alias("baseline_error"),
    )
    log.info(
        "Errors stored in %s: %s", path, write_table(metrics, path).first().asDict()
    )


def _robust_weight(p10: float, median: float, p90: float) -> Column:
    threshold = _FULL_WEIGHT_SPANS * (p90 - p10 or 1.0)
    distance = F.abs(F.col("label") - median)
    return F.when(distance > threshold, threshold / distance).otherwise(1.0)


def _fit_model(df: DataFrame, spec: ModelSpec, fill_values: dict[str, float]) -> dict:
    terms = [*spec.inputs, *spec.terms]
    features = array_to_vector(
        F.array(*[F.expr(term).cast("double") for term in terms])
    )
    train_df = _impute_missing(df, fill_values).select(
        "label", "weight", features.alias("features")
    )
    # For least squares, GeneralizedLinearRegression needs one pass and LinearRegression needs two.
    estimator = (
        LogisticRegression(tol=1e-4) if spec.logistic else GeneralizedLinearRegression()
    )
    model = estimator.setRegParam(_REG_PARAM).setWeightCol("weight").fit(train_df)
    return {
        "fills": fill_values,
        "weights": dict(zip(terms, model.coefficients.toArray())),
        "intercept": model.intercept,
        "logistic": spec.logistic,
    }


def _null_if_implausible(name: str) -> Column:
    value = F.col(name)
    return (
        F.when(value.between(*PLAUSIBLE_RANGES[name]), value)
        if name in PLAUSIBLE_RANGES
        else value
    )


def _impute_missing(df: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    imputed_cols = {
        name: F.coalesce(_null_if_implausible(name), F.lit(value))
        for name, value in fill_values.items()
    }
    indicator_cols = {
        f"{name}_missing": _null_if_implausible(name).isNull().cast("int")
        for name in fill_values
    }
    return df.withColumns(imputed_cols | indicator_cols)
