"""Test climate and spatial metrics on synthetic records with hand-calculated expected results."""

import math
from datetime import date

from tests import build
from tests.compare import assert_rows

NEW_YEAR = date(2016, 1, 1)


def site(location_id, latitude=0.0, **extra_fields):
    return {
        "location_id": location_id,
        "latitude": latitude,
        "longitude": 0.0,
        **extra_fields,
    }


def make_month_observations(location_id, mean_temp, start=NEW_YEAR, days=20):
    return build.daily(location_id, start, temperature_2m_mean=[mean_temp] * days)


def test_growing_degree_days_reset_each_year(run_query):
    rows = build.daily(
        "a", date(2015, 12, 30), temperature_2m_mean=[12.5, 9, 45, None, 10]
    )
    result = run_query("growing_degree_days", observations=rows).drop(
        "location_id", "obs_date"
    )
    assert_rows(result, [(2.5, 2.5, 1), (0.0, 2.5, 2), (35.0, 35.0, 1), (0.0, 35.0, 2)])


def test_rolling_window_covers_thirty_calendar_days(run_query):
    columns = "date", "precipitation_hours", "temperature_2m_mean", "temperature_2m_max"
    readings = (
        ("1/1/2016", 1, 10, 40),
        ("1/30/2016", 2, 20, None),
        ("1/31/2016", 4, None, None),
    )
    rows = [dict(zip(columns, reading), location_id="a") for reading in readings]
    result = run_query("rolling_30_day_weather", observations=rows).drop(
        "location_id", "obs_date"
    )
    assert_rows(
        result, [(1, 1.0, 10.0, 40.0), (2, 3.0, 15.0, 40.0), (2, 6.0, 20.0, None)]
    )


def test_return_levels_require_four_years_with_300_valid_days(run_query):
    rows = []
    for year, annual_max in zip(range(2012, 2016), (45, 45, 45, 65)):
        for location_id, last_value in (("a", 0), ("b", -1 if year == 2012 else 0)):
            daily_rainfall = [annual_max, *[0] * 298, last_value]
            rows += build.daily(
                location_id, date(year, 1, 1), precipitation_sum=daily_rainfall
            )
    # The maxima have mean 50 and standard deviation 10; frequency factors are from Gumbel tables.
    expected = [("a", 2, 4, 48.357), ("a", 10, 4, 63.046), ("a", 50, 4, 75.923)]
    assert_rows(
        run_query("rainfall_return_levels", observations=rows), expected, tolerance=1e-5
    )


def test_drought_index_assigns_same_percentile_to_ties(run_query):
    rows = []
    for year, rain, days in zip(
        range(2012, 2017), (0, 3, 3, 9, 1), (20, 20, 25, 20, 19)
    ):
        series = {"precipitation_sum": [rain] * days, "evapotranspiration": [2] * days}
        rows += [
            row
            for month in (1, 2, 3)
            for row in build.daily("a", date(year, month, 1), **series)
        ]
    result = run_query("drought_index", observations=rows).drop(
        "location_id", "peer_years"
    )
    expected = [(2012, 3, -2.0, 12.5), (2013, 3, 1.0, 50.0), (2014, 3, 1.0, 50.0)]
    assert_rows(result, [*expected, (2015, 3, 7.0, 87.5)])


def test_neighbour_correlation_requires_30_shared_days_within_50_km(run_query):
    rain_hours = {"a": [0, 4] * 15, "b": [3, 1] * 15, "c": [1] * 30, "d": [0, 4] * 15}
    rain_hours["e"] = [None, *rain_hours["a"][1:]]
    rows = [
        row
        for key in rain_hours
        for row in build.daily(key, NEW_YEAR, precipitation_hours=rain_hours[key])
    ]
    location_rows = [
        site("a"),
        site("b", 0.449),
        site("c", 0.8),
        site("d", -0.45),
        site("e"),
    ]
    result = run_query(
        "neighbour_correlation", observations=rows, locations=location_rows
    )
    assert_rows(result, [("a", "b", 30, -1.0, 3.0), ("b", "c", 30, None, 1.0)])


def test_gridded_temperature_uses_inverse_square_distance_weighting(run_query):
    rows = (
        make_month_observations("a", 10.0)
        + make_month_observations("b", 20.0)
        + make_month_observations("c", 99.0, days=19)
    )
    location_rows = [site("a", 0.1), site("b", -0.2), site("c")]
    result = run_query(
        "gridded_monthly_temperature", observations=rows, locations=location_rows
    )
    result = result.filter("longitude = 0 AND latitude IN (-0.75, -0.5, 0, 0.5, 0.75)")
    expected = [(-0.5, 1, 20.0), (0.0, 2, 12.0), (0.5, 1, 10.0)]
    assert_rows(result.select("latitude", "site_count", "temperature"), expected)


def test_lapse_rate_requires_three_distinct_elevations(run_query):
    sites = {
        "a": (0, 29.0),
        "b": (0, 31.0),
        "c": (500, 27.0),
        "d": (2000, 18.0),
        "e": (None, 0.0),
    }
    rows = [
        row
        for location_id, (_, mean_temp) in sites.items()
        for row in make_month_observations(location_id, mean_temp)
    ]
    rows += [
        row
        for location_id in "abc"
        for row in make_month_observations(location_id, 20.0, date(2016, 2, 1))
    ]
    location_rows = [
        site(location_id, elevation=elevation)
        for location_id, (elevation, _) in sites.items()
    ]
    result = run_query(
        "elevation_lapse_rate", observations=rows, locations=location_rows
    )
    assert_rows(result, [(2016, 1, 4, -6.0, 30.0)])


def test_anticorrelated_series_yield_one_pattern_and_constant_series_none(
    spark, run_query, tmp_path
):
    mean_temps = {"a": (23.0, 17.0), "b": (6.0, 14.0), "steady": (0.1, 0.1)}
    rows = []
    for location_id, (mean_2015, mean_2016) in mean_temps.items():
        rows += make_month_observations(
            location_id, mean_2015, date(2015, 1, 1), 23
        ) + make_month_observations(location_id, mean_2016, days=31)
    result = run_query(
        "temperature_patterns", {"output": f"{tmp_path}/out"}, observations=rows
    )
    assert_rows(
        result, [(1, "a", -0.6, 1.0), (1, "b", 0.8, 1.0), (1, "steady", 0.0, 1.0)]
    )
    strengths_df = spark.read.parquet(f"{tmp_path}/out/strengths")
    assert_rows(strengths_df, [(1, 2015, 1, -5.0), (1, 2016, 1, 5.0)])
    for constant_rows in (rows[-54:], []):
        assert run_query("temperature_patterns", observations=constant_rows).isEmpty()


def test_analogue_days_require_thirty_day_lag_and_half_of_locations(run_query):
    rain_hours = {
        "1/1": (3, 0, 1e9),
        "1/2": (1, 2, 1e9),
        "1/3": (1, None, None),
        "1/4": (3, 0, 1e9),
    }
    rain_hours |= {"2/3": (1, 0, 1e9 + 1), "1/5": (1, 0, 1e9 + 1)}
    rows = [
        {
            "location_id": location_id,
            "date": f"{day}/2016",
            "precipitation_hours": value,
        }
        for day, values in rain_hours.items()
        for location_id, value in zip("abc", values)
    ]
    distance = round(math.sqrt(5 / 3), 6)
    expected = [
        (rank, date(2016, 1, day), 3, distance) for rank, day in enumerate((4, 2, 1), 1)
    ]
    assert_rows(
        run_query("analogue_days", observations=rows).drop("obs_date"), expected
    )
    assert run_query("analogue_days").isEmpty()
