"""Test report functions on prepared weather data, including consistency across reports."""

import pytest
from skyledger.sources.tables import read_network
from skyledger.weather.prepared import prepare_weather
from tests import build
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def weather(spark, data_dir):
    return prepare_weather(*read_network(spark, data_dir))


def prepared(spark, *readings):
    rows = [
        {"location_id": "a", "date": day, "temperature_2m_max": max_temp}
        for day, max_temp in readings
    ]
    locations_df = build.create_dataframe(
        spark, "locations", [{"location_id": "a", "city_name": "Elm"}]
    )
    return prepare_weather(
        build.create_dataframe(spark, "observations", rows), locations_df
    )


def test_invalid_day_of_month_keeps_month_with_null_date(spark):
    weather_df = prepared(spark, ("2/30/2015", 1.0), ("2015-01-05", 1.0))
    assert_rows(weather_df.select("year", "month", "obs_date"), [(2015, 2, None)])
