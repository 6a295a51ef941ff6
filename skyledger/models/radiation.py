"""Imputation of missing radiation from the same day's other weather measures.

Rows with missing radiation count as "not high" in the monthly share, which biases it downwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import real_date
from skyledger.functions.numbers import finite
from skyledger.models import training
from skyledger.operators.columns import with_column_no_pushdown

_TARGET = "shortwave_radiation"
_HOLDOUT_EVERY_DAYS = 5

_INPUTS = (
    "sunshine_duration",
    "daylight_duration",
    "cloud_cover",
    "evapotranspiration",
    "temperature_2m_mean",
    "temperature_2m_max",
    "relative_humidity",
    "wind_speed_max",
    "precipitation_hours",
)

# Sunshine is stronger on long days, and evapotranspiration tracks radiation after controlling for
# temperature and wind. The missing-value indicators let the model fall back on a second predictor.
_TERMS = (
    "sunshine_duration * daylight_duration",
    "evapotranspiration * temperature_2m_mean",
    "wind_speed_max * relative_humidity",
    "sunshine_duration_missing",
    "sunshine_duration_missing * cloud_cover",
    "evapotranspiration_missing",
    "evapotranspiration_missing * sunshine_duration",
    *training.SEASON_TERMS,
)


def with_split_roles(observations: DataFrame) -> DataFrame:
    """Add `month` and a `role`: missing, holdout (every fifth day of the month) or train.

    Both are null for rows without a valid date.
    """
    obs_date = F.col("obs_date")
    role = (
        F.when(obs_date.isNull(), None)
        .when(~F.coalesce(finite(_TARGET) >= 0, F.lit(False)), "missing")
        .when(F.dayofmonth(obs_date) % _HOLDOUT_EVERY_DAYS == 0, "holdout")
        .otherwise("train")
    )
    parsed = with_column_no_pushdown(observations, "obs_date", real_date(F.col("date")))
    return parsed.select(
        *observations.columns, F.month(obs_date).alias("month"), role.alias("role")
    )


def train(observations: DataFrame, model_path: str) -> None:
    """Fit the radiation model on the training split and save it."""
    label = F.col(_TARGET).alias("label")
    train_df = (
        with_split_roles(observations)
        .filter(F.col("role") == "train")
        .select(*_INPUTS, "month", label)
    )
    training.train(train_df, training.ModelSpec(_INPUTS, _TERMS), model_path)


def impute_radiation(observations: DataFrame, model_path: str) -> DataFrame:
    """Return all observations, with missing radiation imputed and flagged in `radiation_imputed`.

    Valid measurements are unchanged. `role`, `estimate` and `baseline` are kept for evaluation.
    """
    is_imputed = F.col("role").eqNullSafe("missing")
    estimate = F.when(F.col("role") != "train", F.greatest("prediction", F.lit(0.0)))
    scored = training.apply_saved_model(
        with_split_roles(observations), model_path
    ).select(
        *observations.columns,
        is_imputed.alias("radiation_imputed"),
        "role",
        estimate.alias("estimate"),
        "baseline",
    )
    return scored.withColumn(
        _TARGET, F.when(is_imputed, F.col("estimate")).otherwise(F.col(_TARGET))
    )


def select_estimates(imputed: DataFrame) -> DataFrame:
    """Select the missing and holdout rows from the output of `impute_radiation`.

    The result has the columns (row_no, role, actual, estimate, baseline).
    """
    actual = F.when(F.col("role") == "holdout", F.col(_TARGET)).alias("actual")
    estimated = imputed.filter(F.col("role").isin("missing", "holdout"))
    return estimated.select("row_no", "role", actual, "estimate", "baseline")
