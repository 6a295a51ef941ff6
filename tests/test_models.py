"""Test models against NumPy references, on holdout data, and for data leakage."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from skyledger import settings
from skyledger.models import anomalies, evapotranspiration, queries, radiation, zones
from skyledger.models.training import apply_saved_model
from skyledger.schemas import MEASURES
from skyledger.sources.tables import read_table
from skyledger.weather.observations import filter_valid_dates
from skyledger.weather.sql import WITH_TABLES
from tests import build
from tests.compare import assert_rows, run_sql, to_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(folder, query):
    return run_sql(f"{WITH_TABLES} {query}", folder)


def write_perturbed_dataset(data_dir, output_dir, date_pattern, *columns):
    """Copy the dataset, halving `columns` on dates matching `date_pattern`, and return its path."""
    table = pq.read_table(Path(data_dir, "observations.parquet"))
    date_mask = pc.match_substring_regex(table["date"], date_pattern)
    for name in columns:
        halved = pc.if_else(date_mask, pc.divide(table[name], 2), table[name]).cast(
            table[name].type
        )
        table = table.set_column(table.column_names.index(name), name, halved)
    output_dir.mkdir()
    pq.write_table(table, output_dir / "observations.parquet")
    shutil.copy(Path(data_dir, "locations.parquet"), output_dir)
    return str(output_dir)


def assert_beats_baseline(
    output_dir, actual, predicted, baseline, max_error_ratio, power=1
):
    model_error = (abs(actual - predicted) ** power).mean()
    baseline_error = (abs(actual - baseline) ** power).mean()
    assert model_error <= max_error_ratio * baseline_error
    saved_metrics = pd.read_parquet(Path(output_dir, "errors")).iloc[0]
    assert saved_metrics.model_error == pytest.approx(model_error)
    assert saved_metrics.baseline_error == pytest.approx(baseline_error)


def test_monthly_linear_models_match_numpy_least_squares(spark, folder):
    features = ["precipitation_hours", "sunshine_duration", "wind_speed_max"]
    readings_pdf = select(
        folder, "SELECT * FROM readings WHERE obs_date IS NOT NULL"
    ).to_pandas()
    readings_pdf = readings_pdf[
        (readings_pdf[[*features, "evapotranspiration"]] >= 0).all(axis=1)
    ]
    expected = []
    for month, month_pdf in readings_pdf.groupby("month"):
        x = np.column_stack(
            [np.ones(len(month_pdf)), month_pdf[features] / [1, 3600, 1]]
        )
        y = month_pdf.evapotranspiration.to_numpy()
        train_mask = (month_pdf.year < 2017).to_numpy()
        coefficients = np.linalg.lstsq(x[train_mask], y[train_mask])[0]
        test_errors = (x @ coefficients - y)[~train_mask]
        rmse = np.sqrt(np.mean(test_errors**2)) if len(test_errors) else None
        expected.append(
            (month, int(train_mask.sum()), len(test_errors), *coefficients, rmse)
        )
    assert_rows(queries.evapotranspiration_linear_model(spark, folder), expected)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, folder):
    readings_pdf = select(
        folder, "SELECT * FROM readings WHERE obs_date IS NOT NULL"
    ).to_pandas()
    expected = []
    for _, month_pdf in readings_pdf.dropna(subset=MEASURES).groupby("month"):
        x = (month_pdf[list(MEASURES)] - month_pdf[list(MEASURES)].mean()).to_numpy()
        month_pdf = month_pdf.assign(
            score=np.einsum("ij,ji->i", x, np.linalg.solve(np.cov(x.T), x.T))
        )
        anomalies_pdf = month_pdf.loc[
            month_pdf.score > 30, ["row_no", "location_id", "obs_date", "score"]
        ]
        expected += anomalies_pdf.itertuples(index=False, name=None)
    assert expected
    assert_rows(queries.unusual_days(spark, folder), expected)


def test_month_with_collinear_measures_has_no_model_or_anomalies(spark):
    values = dict(zip(MEASURES, np.random.default_rng(0).pareto(2, (7, 400))))
    values["wind_speed_max"] = 3 * values["precipitation_hours"] + 0.1
    rows = pd.DataFrame(values).assign(date="1/1/2016").to_dict("records")
    observations = build.create_dataframe(
        spark, "observations", [*rows, {**rows[0], "date": "2/1/2016"}]
    )
    assert evapotranspiration.fit_monthly_linear_models(observations).isEmpty()
    assert anomalies.detect_anomalies(
        observations, anomalies.compute_monthly_norms(observations)
    ).isEmpty()


def test_month_with_extreme_outlier_is_still_scored_and_fitted(spark):
    values = np.random.default_rng(1).uniform(1, 2, (500, 7))
    pdf = pd.DataFrame(values, columns=MEASURES).assign(date="1/1/2016")
    pdf.loc[0, "temperature_2m_mean"] = 9
    pdf.loc[1, ["precipitation_hours", "wind_speed_max"]] = 1e9
    observations = build.create_dataframe(
        spark, "observations", pdf.to_dict("records")
    ).repartition(3)
    result = anomalies.detect_anomalies(
        observations, anomalies.compute_monthly_norms(observations)
    )

    # Scores are invariant under this shear transform, which makes the covariance well-conditioned.
    x = pdf[list(MEASURES)].assign(
        wind_speed_max=pdf.wind_speed_max - pdf.precipitation_hours
    )
    x = ((x - x.mean()) / x.std()).to_numpy()
    scores = np.einsum("ij,ji->i", x, np.linalg.solve(np.cov(x.T), x.T))
    assert_rows(
        result.select("row_no", "score"),
        [(1, scores[0]), (2, scores[1])],
        tolerance=1e-6,
    )
    assert evapotranspiration.fit_monthly_linear_models(observations).count() == 1


@pytest.mark.parametrize(
    ("model", "target"),
    [(evapotranspiration, "evapotranspiration"), (radiation, "shortwave_radiation")],
)
def test_outlier_labels_shift_baseline_but_barely_affect_model(
    spark, tmp_path, model, target
):
    rows = [
        {"date": "1/1/2016", target: label}
        for label in [0.9, 1.0, 1.1] * 99 + [999.0] * 3
    ]
    observations = build.create_dataframe(spark, "observations", rows)
    model.train(observations, str(tmp_path))
    scored_row = apply_saved_model(
        filter_valid_dates(observations), str(tmp_path)
    ).first()
    assert scored_row.baseline == pytest.approx(10.98)
    assert scored_row.prediction == pytest.approx(1, abs=0.02)


def test_evapotranspiration_prediction(spark, data_dir, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    result = queries.evapotranspiration_prediction(
        spark, data_dir, output_dir
    ).toArrow()
    valid_dates_sql = "FROM readings WHERE obs_date IS NOT NULL"
    scoring_sql = (
        f"SELECT row_no, evapotranspiration {valid_dates_sql} AND year >= 2017"
    )
    assert_rows(
        result.select(["row_no", "actual"]), to_tuples(select(data_dir, scoring_sql))
    )
    baseline_sql = f"SELECT avg(evapotranspiration) {valid_dates_sql} AND year < 2017 AND evapotranspiration >= 0"
    [(baseline,)] = to_tuples(select(data_dir, baseline_sql))
    holdout_pdf = result.to_pandas().query("actual >= 0")
    assert_beats_baseline(
        output_dir, holdout_pdf.actual, holdout_pdf.predicted, baseline, 0.3
    )

    perturbed_dir = write_perturbed_dataset(
        data_dir, tmp_path / "changed", "/201[78]$", "evapotranspiration"
    )
    perturbed_result = queries.evapotranspiration_prediction(spark, perturbed_dir)
    assert_rows(
        perturbed_result.drop("actual"), to_tuples(result.drop_columns("actual"))
    )

    model_files = sorted(Path(output_dir, "model").iterdir())
    rescored_df = queries.evapotranspiration_prediction(
        spark, awkward_dir, output_dir, retrain=False
    )
    edge_case_pdf = rescored_df.toPandas()
    assert sorted(Path(output_dir, "model").iterdir()) == model_files
    assert len(edge_case_pdf) == len(select(awkward_dir, scoring_sql))
    assert edge_case_pdf.predicted.between(0, 100).all()


def test_scoring_raises_when_training_set_is_empty(spark, tmp_path):
    observations = build.create_dataframe(spark, "observations", [{"date": "1/1/2018"}])
    evapotranspiration.train(observations, str(tmp_path))
    with pytest.raises(PySparkException, match="no rows to train on"):
        evapotranspiration.score(observations, str(tmp_path)).collect()


def test_radiation_imputation(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    result = queries.radiation_imputation(spark, data_dir, output_dir)
    roles_cte = """, roles AS (
        SELECT row_no, CASE WHEN shortwave_radiation >= 0 THEN shortwave_radiation END AS actual,
               CASE WHEN actual IS NULL THEN 'missing'
                    WHEN day(obs_date) % 5 = 0 THEN 'holdout' END AS role
        FROM readings WHERE obs_date IS NOT NULL)"""
    scoring_sql = (
        f"{roles_cte} SELECT row_no, role, actual FROM roles WHERE role IS NOT NULL"
    )
    expected = select(data_dir, scoring_sql)
    assert_rows(result.drop("estimate"), to_tuples(expected))
    baseline_sql = f"{roles_cte} SELECT avg(actual) FROM roles WHERE role IS NULL"
    [(baseline,)] = to_tuples(select(data_dir, baseline_sql))
    result_pdf = result.toPandas()
    assert result_pdf.estimate.between(0, 100).all()
    assert_beats_baseline(
        output_dir, result_pdf.actual, result_pdf.estimate, baseline, 0.35
    )

    perturbed_dir = write_perturbed_dataset(
        data_dir, tmp_path / "changed", "/[0-9]?[05]/", "shortwave_radiation"
    )
    perturbed_result = queries.radiation_imputation(spark, perturbed_dir)
    assert_rows(perturbed_result.drop("actual"), to_tuples(result.drop("actual")))


def test_imputation_preserves_measured_values(spark, awkward_dir, tmp_path):
    queries.radiation_imputation(spark, awkward_dir, str(tmp_path))
    source_pdf = read_table(spark, awkward_dir, "observations").toPandas()
    source_pdf = source_pdf.set_index("row_no").sort_index()
    imputed_pdf = pd.read_parquet(tmp_path / "scores").set_index("row_no").sort_index()
    is_imputed = imputed_pdf.radiation_imputed
    assert (
        is_imputed.any()
        and imputed_pdf.shortwave_radiation[is_imputed].between(0, 100).all()
    )
    assert not source_pdf.shortwave_radiation[is_imputed].between(0, 1e300).any()
    source_pdf.loc[is_imputed, "shortwave_radiation"] = imputed_pdf.estimate[is_imputed]
    pd.testing.assert_frame_equal(
        imputed_pdf[source_pdf.columns], source_pdf, check_exact=True
    )


def test_rain_tomorrow(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    result = queries.rain_tomorrow(spark, data_dir, output_dir)
    outcomes_cte = """, outcomes AS (
        SELECT d.location_id, d.obs_date, n.precipitation_hours > 0 AS rained
        FROM location_days d LEFT JOIN location_days n
          ON n.location_id = d.location_id AND n.obs_date = d.obs_date + 1
        WHERE d.precipitation_hours IS NOT NULL)"""
    expected = select(
        data_dir, f"{outcomes_cte} FROM outcomes WHERE year(obs_date) >= 2017"
    )
    assert_rows(result.drop("probability"), to_tuples(expected))
    baseline_sql = f"{outcomes_cte} SELECT avg(rained::INT) FROM outcomes WHERE year(obs_date + 1) < 2017"
    [(baseline,)] = to_tuples(select(data_dir, baseline_sql))
    result_pdf = result.toPandas()
    assert result_pdf.probability.between(0, 1).all()
    labels = result_pdf.rained_next_day.astype(float)
    assert_beats_baseline(
        output_dir, labels, result_pdf.probability, baseline, 0.85, power=2
    )

    features = ["precipitation_hours", "relative_humidity", "cloud_cover"]
    perturbed_dir = write_perturbed_dataset(
        data_dir, tmp_path / "changed", "/2018$", *features
    )
    prior_year_filter = "year(obs_date) = 2017"
    perturbed_result = queries.rain_tomorrow(spark, perturbed_dir).where(
        prior_year_filter
    )
    assert_rows(
        perturbed_result, to_tuples(result.where(prior_year_filter)), tolerance=1e-7
    )


def test_rain_tomorrow_predicts_zero_without_positive_labels(spark, tmp_path):
    rows = build.daily("a", date(2016, 12, 20), precipitation_hours=[0.0] * 15)
    result = queries.rain_tomorrow(
        spark, build.write_data_folder(tmp_path, observations=rows)
    )
    assert_rows(result.select("probability"), [(0.0,)] * 3)


def test_temperature_forecast(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    result = queries.monthly_temperature_forecast(spark, data_dir, output_dir)
    expected_sql = """, means AS (
        SELECT district, year, month, avg(temperature_2m_mean) AS mean
        FROM dated_weather WHERE temperature_2m_mean IS NOT NULL GROUP BY ALL),
    wanted AS (
        SELECT district, unnest(range(1, 13)) AS month, 2017 AS year, avg(mean) AS baseline
        FROM means WHERE means.year < 2017 GROUP BY district
        HAVING count(*) >= 24 AND count(DISTINCT means.month) = 12)
    SELECT district, month, mean, baseline
    FROM wanted LEFT JOIN means USING (district, year, month)"""
    expected = select(data_dir, expected_sql)
    assert_rows(result.drop("forecast"), to_tuples(expected.drop_columns("baseline")))
    result_pdf = result.toPandas().merge(expected.to_pandas())
    assert np.isfinite(result_pdf.forecast).all()
    assert_beats_baseline(
        output_dir, result_pdf.actual, result_pdf.forecast, result_pdf.baseline, 0.8
    )

    perturbed_dir = write_perturbed_dataset(
        data_dir, tmp_path / "changed", "/201[78]$", "temperature_2m_mean"
    )
    perturbed_result = queries.monthly_temperature_forecast(spark, perturbed_dir)
    assert_rows(perturbed_result.drop("actual"), to_tuples(result.drop("actual")))


def test_climate_zones_are_compact_converged_and_deterministic(
    spark, data_dir, tmp_path
):
    result = queries.climate_zones(spark, data_dir, str(tmp_path))
    measures = zones.PROFILE_FEATURES.values()
    expected_sql = f"""SELECT location_id, {", ".join(f"avg({name})" for name in measures)}
        FROM location_days WHERE {" + ".join(measures)} IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 300"""
    assert_rows(result.drop("zone"), to_tuples(select(data_dir, expected_sql)))

    result_pdf = result.toPandas()
    features = result_pdf[list(zones.PROFILE_FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf.zone).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == result_pdf.zone) >= 0.98
    assert (
        squared_distances[np.arange(len(result_pdf)), result_pdf.zone - 1].sum()
        <= 0.45 * features.size
    )
    assert len(pd.read_parquet(tmp_path / "centres")) == 4
    assert len(pd.read_parquet(tmp_path / "scaling")) == 3

    with settings.overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(queries.climate_zones(spark, data_dir), to_tuples(result))


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_zones(spark, tmp_path, distinct):
    temperatures = [0.1] * 200 + [float(n) for n in range(1, distinct)]
    columns = dict.fromkeys(zones.PROFILE_FEATURES, [0.1] * len(temperatures))
    profiles = spark.createDataFrame(
        pa.table(columns | {"mean_temperature": temperatures})
    )
    zones.train(profiles, tmp_path)
    assignments = (
        zones.assign(profiles, tmp_path).select("zone", "mean_temperature").distinct()
    )
    assert_rows(assignments, list(enumerate(sorted(set(temperatures)), 1)))


def test_two_climates_yield_two_zones_regardless_of_series_length(run_query):
    rows = []
    for i in range(12):
        profile = zip(zones.PROFILE_FEATURES.values(), (20.1 + 5 * (i % 2), 0.1, 17.3))
        series = {name: [value] * (300 + 37 * i) for name, value in profile}
        rows += build.daily(str(i), date(2015, 1, 1), **series)
    result = run_query("climate_zones", observations=rows).select("location_id", "zone")
    assert_rows(result, [(str(i), 1 + i % 2) for i in range(12)])
