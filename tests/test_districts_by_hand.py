"""Tests for district reports, using small synthetic inputs with hand-computed results."""

import math
from datetime import date

import pytest

from tests.compare import assert_rows

DISTRICT_NAMES = {"a": "Elm", "a2": "Elm", "b": "Oak", "c": "ash", "unnamed": None}


@pytest.fixture
def report(run_query):
    """Run a query over rows of (location, date, *values of the named columns)."""

    def run_report(query_name, columns, *rows):
        column_names = ["location_id", "date", *columns.split()]
        invalid_rows = [
            ("unnamed", *rows[0][1:]),
            ("x", *rows[0][1:]),
            ("a", "2/30/2016", *rows[0][2:]),
        ]
        return run_query(
            query_name,
            observations=[
                dict(zip(column_names, row, strict=True))
                for row in (*rows, *invalid_rows)
            ],
            locations=[
                {"location_id": location_id, "city_name": city}
                for location_id, city in DISTRICT_NAMES.items()
            ],
        )

    return run_report


def test_radiation_exceedance(report):
    rows = [
        ("a", f"1/1/201{year}", value)
        for year, value in enumerate([5, 15, 20.01, None])
    ]
    rows.append(("b", "1/1/2016", None))
    shares = {5: 50.0, 10: 50.0, 15: 25.0, 20: 25.0, 25: 0.0}
    expected = [("Elm", 1, threshold, 4, share) for threshold, share in shares.items()]
    expected += [("Oak", 1, threshold, 1, None) for threshold in shares]
    assert_rows(
        report("district_radiation_exceedance", "shortwave_radiation", *rows), expected
    )


def test_seasonal_evapotranspiration(report):
    readings = {"8/31/2015": 2, "9/1/2015": 5, "3/31/2016": -1, "4/1/2016": None}
    rows = [("a", *reading) for reading in readings.items()]
    result_df = report("seasonal_evapotranspiration", "evapotranspiration", *rows).drop(
        "district"
    )
    expected = [
        (2015, "apr_aug", 1, 2.0),
        (2015, "sep_mar", 2, 2.0),
        (2016, "apr_aug", 0, None),
    ]
    assert_rows(result_df, expected)


def test_hot_month_threshold_is_exclusive(report):
    means = [(1, 29.9), (1, 30.1), (2, 30.000001), (3, None), (4, 10), (5, 10)]
    rows = [("a", f"{month}/1/2016", mean) for month, mean in means]
    result_df = report("hot_month_share", "temperature_2m_mean", *rows)
    assert_rows(result_df, [("Elm", 2016, 4, 1, 25.0)])


def test_precipitation_month_matrix(report):
    readings = {
        "12/31/2014": 9,
        "1/1/2015": 1,
        "1/2/2015": 2,
        "2/1/2015": 0,
        "12/1/2015": 4,
    }
    rows = [*[("a", *reading) for reading in readings.items()], ("b", "1/1/2015", None)]
    expected = [
        ("Elm", 2015, 3.0, 0.0, *[None] * 9, 4.0, 7.0),
        ("Oak", 2015, *[None] * 13),
    ]
    assert_rows(
        report("precipitation_month_matrix", "precipitation_hours", *rows), expected
    )


def test_cube_averages_rows_and_counts_distinct_locations(report):
    rows = (
        ("a", "1/1/2016", 10, 7200),
        ("a2", "1/1/2016", 20, None),
        ("a", "2/1/2016", 60, None),
    )
    metrics = {
        1: (2, 2, None, 15.0, None, 2.0, None),
        2: (1, 1, None, 60.0, None, None, None),
        None: (3, 2, None, 30.0, None, 2.0, None),
    }
    group_keys = [
        (district, year) for district in ("Elm", None) for year in (2016, None)
    ]
    expected = [
        (*key, month, *values)
        for key in group_keys
        for month, values in metrics.items()
    ]
    assert_rows(
        report("dashboard_cube", "temperature_2m_mean sunshine_duration", *rows),
        expected,
    )


def test_measure_correlations(report):
    pairs = {"a": [(1, 1), (2, 3), (3, 2), (9, None)], "b": [(1, 1), (2, 2)]}
    pairs["c"] = [(1, 0.1), (2, 0.1), (3, 0.1), (None, 5)]
    rows = [
        (location_id, "1/1/2016", *pair)
        for location_id in pairs
        for pair in pairs[location_id]
    ]
    result_pdf = report(
        "measure_correlations", "wind_speed_max evapotranspiration", *rows
    ).toPandas()
    paired_pdf = result_pdf[result_pdf.pair_count > 0].set_index("district").fillna(9)
    assert len(result_pdf) == 63 and set(paired_pdf.measure_a) == {"evapotranspiration"}
    assert paired_pdf.pair_count.to_dict() == {"Elm": 3, "Oak": 2, "ash": 3}
    assert paired_pdf.correlation.to_dict() == pytest.approx(
        {"Elm": 0.5, "Oak": 9, "ash": 9}
    )


def test_bottom_decile_includes_ties(report):
    values = [
        (1, 3, 0, 10),
        (2, 6, 3600, 20),
        (2, 9, 7200, 60),
        *[(5, 0, 0, 0)] * 8,
        (0, -1, 0, 0),
    ]
    columns = "evapotranspiration precipitation_hours sunshine_duration wind_speed_max"
    rows = [("a", "1/1/2016", *measures) for measures in values]
    result_df = report("low_evapotranspiration_conditions", columns, *rows)
    assert_rows(result_df, [("Elm", 1, 2.0, 3, 6.0, 1.0, 30.0)])


def test_wind_rose_sector_boundaries(report):
    north = [(338, 10, 30), (360, 20, None), (22, 0, 35)]
    others = [
        (23, 5, None),
        (337, 7, 9),
        (361, 5, 5),
        (None, 5, 5),
        (90, -1, 5),
        (90, None, 5),
    ]
    rows = [("a", "1/1/2016", *wind) for wind in north + others]
    result_df = report(
        "district_wind_rose", "wind_direction wind_speed_max wind_gusts_max", *rows
    )
    expected = [
        ("N", 3, 10.0, 35.0, 60.0),
        ("NE", 1, 5.0, None, 20.0),
        ("NW", 1, 7.0, 9.0, 20.0),
    ]
    assert_rows(result_df.drop("district"), expected)


def test_measure_profile(report):
    rows = [("a", "1/1/2016", value) for value in (1, 1, 3, 7, math.inf)] + [
        ("b", "1/1/2016", 4)
    ]
    result_df = report("measure_profile", "wind_speed_max", *rows)
    result_df = result_df.where(
        "measure IN ('wind_speed_max', 'evapotranspiration')"
    ).drop("measure")
    expected = [
        ("Elm", 4, 1, 1.0, 7.0, 3.0, 2.0, 8**0.5),
        ("Oak", 1, 0, 4.0, 4.0, 4.0, 4.0, None),
    ]
    assert_rows(
        result_df, [*expected, ("Elm", 0, 5, *[None] * 5), ("Oak", 0, 1, *[None] * 5)]
    )


def test_anomalies_and_trend(report):
    means = [(2012, 10), (2012, 12), (2013, 11), (2014, None), (2016, 17)]
    rows = [("a", f"1/1/{year}", mean) for year, mean in means]
    result_df = report("monthly_anomalies", "temperature_2m_mean", *rows).drop(
        "district", "month"
    )
    expected = [(2012, 11.0, 13.0, 3, -2.0, None), (2013, 11.0, 13.0, 3, -2.0, 0.0)]
    assert_rows(result_df, [*expected, (2016, 17.0, 13.0, 3, 4.0, None)])
    rows += [("a", "2/1/2012", 9), ("a", "2/1/2013", 8), ("b", "1/1/2012", 5)]
    assert_rows(
        report("warming_trend", "temperature_2m_mean", *rows), [("Elm", 4, 2, 1, 7.5)]
    )
