"""Training and scoring jobs over the tables in a data directory.

Each job writes its artifacts under `output`, or under a new directory in the shared workspace:
weights in `model`, scored rows in `scores`, and model and baseline error metrics in `errors`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.models import (
    anomalies,
    evapotranspiration,
    forecast,
    radiation,
    rain,
    zones,
)
from skyledger.models.training import report_error_metrics
from skyledger.sources import files
from skyledger.sources.tables import (
    read_location_days,
    read_network,
    read_table,
    write_table,
)
from skyledger.sources.workspace import resolve_output_folder, pin


def evapotranspiration_linear_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, test and save a readable model of evapotranspiration for each calendar month."""
    fits = evapotranspiration.fit_monthly_linear_models(
        read_table(spark, data_dir, "observations")
    )
    return write_table(fits, resolve_output_folder(spark, output, "monthly-fits"))


def evapotranspiration_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None, retrain: bool = True
) -> DataFrame:
    """Learn evapotranspiration from the other measures, and score the years from 2017 on."""
    model_path, scores_path, errors_path = _folders(spark, output, "evapotranspiration")
    observations = read_table(spark, data_dir, "observations")
    if retrain:
        evapotranspiration.train(observations, model_path)
    scored = write_table(
        evapotranspiration.score(observations, model_path), scores_path
    )
    report_error_metrics(
        scored, F.when(F.col("actual") >= 0, F.col("actual")), "predicted", errors_path
    )
    return scored.drop("baseline")


def radiation_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None, retrain: bool = True
) -> DataFrame:
    """Write the observations with missing radiation imputed, and evaluate on holdout days."""
    model_path, scores_path, errors_path = _folders(spark, output, "radiation")
    observations = read_table(spark, data_dir, "observations")
    if retrain:
        radiation.train(observations, model_path)
    scored = radiation.select_estimates(
        write_table(radiation.impute_radiation(observations, model_path), scores_path)
    )
    report_error_metrics(scored, F.col("actual"), "estimate", errors_path)
    return scored.drop("baseline")


def rain_tomorrow(
    spark: SparkSession, data_dir: str, output: str | None = None, retrain: bool = True
) -> DataFrame:
    """Predict the probability of next-day rain for each location from 2017 onwards."""
    model_path, scores_path, errors_path = _folders(spark, output, "rain")
    features_df = pin(rain.build_labelled_features(read_location_days(spark, data_dir)))
    if retrain:
        rain.train(features_df, model_path)
    scored = write_table(rain.score(features_df, model_path), scores_path)
    label = F.col("rained_next_day").cast("double")
    report_error_metrics(scored, label, "probability", errors_path, squared=True)
    return scored.drop("baseline")


def monthly_temperature_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each district's monthly temperatures for 2017 and evaluate against actuals."""
    _, scores_path, errors_path = _folders(spark, output, "forecast")
    scored = write_table(
        forecast.forecast_year(*read_network(spark, data_dir)), scores_path
    )
    report_error_metrics(scored, F.col("actual"), "forecast", errors_path)
    return scored.drop("baseline")


def climate_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster locations into four zones by temperature, rain and radiation."""
    model_path = resolve_output_folder(spark, output, "zones")
    profiles = pin(zones.compute_climate_profiles(read_location_days(spark, data_dir)))
    zones.train(profiles, model_path)
    return zones.assign(profiles, model_path)


def unusual_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the monthly means and covariances of the measures, and flag anomalous rows."""
    observations = read_table(spark, data_dir, "observations")
    output = resolve_output_folder(spark, output, "norms")
    norms = write_table(anomalies.compute_monthly_norms(observations), output)
    return anomalies.detect_anomalies(observations, norms)


def _folders(spark: SparkSession, output: str | None, label: str) -> list[str]:
    output = resolve_output_folder(spark, output, label)
    return [files.join(output, name) for name in ("model", "scores", "errors")]
