"""Models of daily evapotranspiration, trained on early years and tested on later ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import SECONDS_PER_HOUR
from skyledger.models import training
from skyledger.operators.clouds import MultivariateStats, collect_group_stats
from skyledger.schemas import MEASURES
from skyledger.weather.observations import filter_valid_dates, filter_non_negative

FIRST_TEST_YEAR = 2017

_TARGET = "evapotranspiration"
_INPUTS = [name for name in MEASURES if name != _TARGET]

# Interaction terms: radiation drives more evaporation in warm air, as does wind on warm and sunny
# days. Sunshine is a proxy for radiation when radiation is missing.
_TERMS = (
    "shortwave_radiation * temperature_2m_mean",
    "wind_speed_max * temperature_2m_mean",
    "wind_speed_max * sunshine_duration",
    "shortwave_radiation_missing",
    "shortwave_radiation_missing * sunshine_duration",
    *training.SEASON_TERMS,
)

_COEFFICIENTS = ("intercept", "per_rain_hour", "per_sunshine_hour", "per_wind_kmh")
_FITS_SCHEMA = pa.schema(
    {
        "month": pa.int32(),
        "train_rows": pa.int64(),
        "test_rows": pa.int64(),
        **dict.fromkeys([*_COEFFICIENTS, "test_rmse"], pa.float64()),
    }
)


def train(
    observations: DataFrame, model_path: str, first_test_year: int = FIRST_TEST_YEAR
) -> None:
    """Learn evapotranspiration from the other six measures and the month, and save the model."""
    train_df = filter_valid_dates(observations).filter(F.col("year") < first_test_year)
    label = F.col(_TARGET).alias("label")
    train_df = filter_non_negative(train_df, _TARGET).select(*_INPUTS, "month", label)
    training.train(train_df, training.ModelSpec(_INPUTS, _TERMS), model_path)


def score(
    observations: DataFrame, model_path: str, from_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return (row_no, actual, predicted, baseline) for each observation from `from_year` on."""
    test_df = filter_valid_dates(observations).filter(F.col("year") >= from_year)
    return training.apply_saved_model(test_df, model_path).select(
        "row_no",
        F.col(_TARGET).alias("actual"),
        F.greatest("prediction", F.lit(0.0)).alias("predicted"),
        "baseline",
    )


def fit_monthly_linear_models(
    observations: DataFrame,
    first_test_year: int = FIRST_TEST_YEAR,
    min_train_rows: int = 30,
) -> DataFrame:
    """Fit and evaluate an OLS model on rain hours, sunshine and wind for each calendar month.

    A single pass computes the matrix factors of each month's train and test sets. Coefficients and
    test RMSE are derived from those 24 small matrices. Months without a unique fit are omitted.
    """
    columns = ["precipitation_hours", "sunshine_duration", "wind_speed_max", _TARGET]
    valid_df = filter_non_negative(
        filter_valid_dates(observations), *columns
    ).withColumns(
        {
            "sunshine_duration": F.col("sunshine_duration") / SECONDS_PER_HOUR,
            "trains": F.col("year") < first_test_year,
        }
    )
    group_stats = collect_group_stats(valid_df, ["month", "trains"], columns)
    fits = []
    for (month, is_train), stats in group_stats.items():
        if is_train and stats.count >= min_train_rows:
            fit = _fit_least_squares(stats, group_stats.get((month, False)))
            if fit:
                fits.append({"month": month, **fit})
    return observations.sparkSession.createDataFrame(
        pa.Table.from_pylist(fits, _FITS_SCHEMA)
    )


def _fit_least_squares(
    train_stats: MultivariateStats, test_stats: MultivariateStats | None
) -> dict | None:
    """Regress the last column on the others. Return None if the solution is not unique."""
    if not train_stats.spans(len(train_stats.means) - 1):
        return None
    slopes = np.linalg.solve(train_stats.factor[:-1, :-1], train_stats.factor[:-1, -1])
    residual_weights = np.append(-slopes, 1)
    intercept = residual_weights @ train_stats.means
    fit = {"train_rows": train_stats.count, "test_rows": 0}
    if test_stats:
        variance = (
            (test_stats.factor @ residual_weights) ** 2
        ).sum() / test_stats.count
        bias = residual_weights @ test_stats.means - intercept
        fit |= {"test_rows": test_stats.count, "test_rmse": np.sqrt(variance + bias**2)}
    return fit | dict(zip(_COEFFICIENTS, [intercept, *slopes]))
