"""Tests for climate statistics, using time series with known expected results."""

import math
import random
import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.climate import heat, homogenise, queries, rainfall, seasons, water
from skyledger.climate.network_index import network_temperature_index
from skyledger.weather.sql import WITH_TABLES
from tests import build
from tests.compare import assert_rows, run_sql
from tests.work import measured


def record(spark, start, **series):
    return build.days(spark, build.daily("a", start, **series))


def test_heat_wave_spans_year_boundary_but_ends_at_null_day(spark):
    temperatures = [20.0] * 60 + [31.0, 33.0, 32.0, None, 34.0, 35.0]
    waves_df = heat.heat_waves(
        record(spark, date(2015, 11, 1), temperature_2m_max=temperatures)
    )
    assert_rows(waves_df, [("a", date(2015, 12, 31), date(2016, 1, 2), 3, 33.0, 20.0)])


def test_record_highs_exclude_ties(spark):
    daily_df = record(
        spark, date(2016, 1, 1), temperature_2m_max=[20.0, 25.0, 25.0, 26.0]
    )
    expected = [("a", date(2016, 1, 4), 26.0, 25.0, date(2016, 1, 2))]
    assert_rows(heat.record_highs(daily_df, min_history_days=2), expected)


def test_spells_and_rolling_windows_reset_at_year_boundary(spark):
    depths = [1.0, 2.0, 3.0, 4.0, 0.5, 0.0, 5.0, 6.0, -1.0, 7.0]
    indices_df = rainfall.annual_indices(
        record(spark, date(2015, 12, 29), precipitation_sum=depths)
    )
    expected = [
        ("a", 2015, 3, 3, 6.0, 3.0, None, 0, 3),
        ("a", 2016, 6, 4, 22.5, 7.0, 15.5, 2, 2),
    ]
    assert_rows(indices_df, expected)


def test_rainy_seasons_across_climate_types(spark):
    rng = random.Random(0)
    days = [date(2013, 1, 1) + timedelta(n) for n in range(4 * 365 + 1)]
    climates = {
        "new year": lambda day: 10.0 * (day.month in (11, 12, 1, 2, 3)),
        "holidays": lambda day: (
            None if day.day == 25 else 10.0 * (day.month in (11, 12, 1, 2, 3))
        ),
        "two monsoons": lambda day: {5: 8.0, 6: 8.0, 10: 10.0, 11: 10.0}.get(
            day.month, 0.0
        ),
        "one dry month": lambda day: 10.0 * (day.month != 7),
        "desert": lambda day: 0.0,
        "flat": lambda day: 5 + rng.uniform(-0.05, 0.05),
        "showers": lambda day: rng.expovariate(0.1) * (rng.random() < 0.2),
        "summers only": lambda day: (
            5.0 * (day.month == 7) if 4 < day.month < 10 else None
        ),
    }
    rows = []
    for name, rainfall_fn in climates.items():
        rows += build.daily(
            name, days[0], precipitation_sum=list(map(rainfall_fn, days))
        )
    result = seasons.rainy_seasons(build.days(spark, rows)).toArrow()
    expected = [(name, 305, 90, 151, "seasonal") for name in ("new year", "holidays")]
    expected += [("two monsoons", 274, 334, 61, "seasonal")]
    expected += [("one dry month", 213, 181, 334, "seasonal")]
    expected += [
        (name, None, None, None, "no_season") for name in ("desert", "flat", "showers")
    ]
    expected += [("summers only", None, None, None, "incomplete_year")]
    assert_rows(result.drop_columns("annual_mm"), expected)
    totals = result.to_pandas().set_index("location_id").annual_mm
    assert list(totals[["holidays", "two monsoons", "desert"]]) == pytest.approx(
        [1510, 1098, 0]
    )


def test_rainy_season_partitions_scale_with_location_count(spark):
    rows = [
        {
            "location_id": str(n),
            "date": f"{month}/1/2015",
            "precipitation_sum": 9.0 * (month > 8),
        }
        for n in range(120)
        for month in range(1, 13)
    ]
    with settings.overridden(spark, {settings.ROWS_PER_TASK: str(4 * 3 * 365)}):
        result_df = seasons.rainy_seasons(build.days(spark, rows))
        sizes = [
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 120 and max(sizes) <= 12


def test_climatology_is_not_gap_filled_when_too_many_days_are_missing(spark):
    daily_df = record(spark, date(2015, 1, 1), precipitation_sum=[1.0, 2.0])
    assert [
        seasons._compute_daily_climatology(daily_df, limit).count()
        for limit in (362, 363)
    ] == [2, 365]


def test_soil_water_balance_tracks_surplus_deficit_and_carryover(spark):
    amounts = {
        "precipitation_sum": [10.0, 0, 0, 30.1],
        "evapotranspiration": [2.5, 60, 50, 0.2],
    }
    monthly_df = water.soil_water_balance(record(spark, date(2015, 12, 30), **amounts))
    expected = [("a", 2015, 12, 2, 7.5, 0.0, 40.0), ("a", 2016, 1, 2, 0.0, 10.0, 29.9)]
    assert_rows(monthly_df, expected, tolerance=0)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_network_index_matches_least_squares_fit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    means = run_sql(f"{WITH_TABLES} FROM location_months", folder).to_pandas()
    by_month = means.groupby(["year", "month"]).mean_temperature
    design_matrix = np.hstack(
        [pd.get_dummies(by_month.ngroup()), pd.get_dummies(means.location_id)]
    )
    coefficients = np.linalg.lstsq(design_matrix.astype(float), means.mean_temperature)[
        0
    ]
    levels, offsets = np.split(coefficients, [by_month.ngroups])
    expected = (
        by_month.agg(["count", "mean"])
        .assign(level=levels + offsets.mean())
        .reset_index()
    )
    expected_rows = list(expected.itertuples(index=False, name=None))
    assert_rows(queries.network_temperature_index(spark, folder), expected_rows)


def test_network_index_job_count_is_independent_of_history_length(spark):
    def count_jobs(years):
        month_index = F.col("id") % (12 * years)
        grid_df = spark.range(12 * years * 40).select(
            month_index.alias("number"),
            F.floor(
                (month_index + F.floor(F.col("id") / (12 * years * 20)) * 24) / 24
            ).alias("site"),
            (F.floor(F.col("id") / (12 * years)) % 20 + 1).alias("day"),
        )
        daily_df = grid_df.selectExpr(
            "string(site) AS location_id",
            "make_date(1900 + number div 12, number % 12 + 1, day) AS obs_date",
            "double(number + site * site) AS temperature_2m_mean",
        )
        with measured(spark) as metrics:
            index_pdf = (
                network_temperature_index(daily_df)
                .toPandas()
                .sort_values(["year", "month"])
            )
        assert np.diff(index_pdf.adjusted_mean) == pytest.approx(
            np.ones(12 * years - 1)
        )
        return metrics.jobs

    assert count_jobs(100) == count_jobs(10)


def test_adding_colder_station_does_not_bias_network_index(spark):
    means = {
        ("coast", 1): 30.0,
        ("coast", 2): 31.0,
        ("peak", 2): 11.0,
        ("peak", 3): 13.0,
    }
    means |= {("unconnected", 6): 5.0}
    rows = []
    for (name, month), mean in means.items():
        rows += build.daily(name, date(2016, month, 1), temperature_2m_mean=[mean] * 20)
    index_df = network_temperature_index(build.days(spark, rows))
    expected = [
        (1, 1, 30.0, 20.0),
        (2, 2, 21.0, 21.0),
        (3, 1, 13.0, 23.0),
        (6, 1, 5.0, 5.0),
    ]
    assert_rows(index_df.drop("year"), expected)


def test_homogenise_corrects_injected_shifts_and_preserves_regional_warming(spark):
    rng = random.Random(0)
    days = [date(2012, 1, 1) + timedelta(n) for n in range(6 * 365)]
    regional_signal = [
        22 + 5 * math.sin(n / 58) + rng.gauss(0, 2) + 1.5 * (day.year >= 2015)
        for n, day in enumerate(days)
    ]
    injected = {("1", 2014, 3): 1.5, ("2", 2013, 9): -1.0, ("2", 2016, 2): 2.0}

    def compute_bias(name, day):
        in_effect = [
            key
            for key in injected
            if key[0] == name and key[1:] <= (day.year, day.month)
        ]
        return sum(injected[key] for key in in_effect)

    rows, location_rows = [], []
    for i in range(9):
        name = str(i)
        values = [
            baseline - i + rng.gauss(0, 0.7) + compute_bias(name, day)
            for day, baseline in zip(days, regional_signal)
        ]
        values[400] = values[400] * 1.8 + 32 if i == 3 else values[400]
        rows += build.daily(name, days[0], temperature_2m_mean=values)
        longitude = 90.0 if i == 8 else 0.0
        location_rows.append(
            {"location_id": name, "latitude": 0.1 * i, "longitude": longitude}
        )

    series_df = homogenise.build_monthly_series(build.days(spark, rows))
    locations_df = build.create_dataframe(spark, "locations", location_rows)
    shifts_df = homogenise.find_shifts(series_df, locations_df)
    detected = {
        (row.location_id, row.year, row.month): row["shift"]
        for row in shifts_df.collect()
    }
    assert detected == pytest.approx(injected, abs=0.15)

    adjusted = homogenise.homogenise(series_df, locations_df).toPandas()
    pivoted = adjusted.set_index(
        ["year", "month", "location_id"]
    ).adjusted_temperature.unstack()
    assert pivoted.shape == (72, 9)
    assert pivoted.sub(pivoted["0"], axis=0).std().max() < 0.25
    assert not adjusted.adjustment[~adjusted.location_id.isin(["1", "2"])].any()
    assert not adjusted.adjustment[adjusted.year == 2017].any()


def test_homogenise_reports_reason_for_skipped_locations(spark):
    latitudes = {"a": 0.0, "b": 0.1, "c": 0.2, "new": 0.0, "remote": 50.0, "lost": None}
    location_rows = [
        {"location_id": n, "latitude": lat, "longitude": 0.0}
        for n, lat in latitudes.items()
    ]
    monthly_rows = [
        (name, n, 20.0)
        for name in latitudes
        for n in range(11 if name == "new" else 12)
    ]
    series_df = spark.createDataFrame(
        monthly_rows, ["location_id", "number", "mean_temperature"]
    )
    result_df = homogenise.homogenise(
        series_df, build.create_dataframe(spark, "locations", location_rows)
    )
    result_df = result_df.select(
        "location_id", "status", "adjustment", "adjusted_temperature"
    ).distinct()
    reasons = {"new": "too_short", "remote": "no_witnesses", "lost": "no_position"}
    expected = [(name, "examined", 0.0, 20.0) for name in "abc"]
    assert_rows(
        result_df, expected + [(*reason, None, 20.0) for reason in reasons.items()]
    )


def test_skewed_neighbour_join_is_salted(spark, as_if_huge):
    differences_df = spark.range(2000).selectExpr(
        "string(id) AS location_id",
        "string(id % 2) AS neighbour_id",
        "5 number",
        "1d difference",
    )
    shifts_df = homogenise._estimate_shift_sizes(
        differences_df, differences_df.select("location_id", "number")
    )
    assert re.search(
        r"Join \[neighbour_id#\d+, _salt", shifts_df._jdf.queryExecution().toString()
    )
