"""Test physical plan properties that only matter at scale."""

import contextlib
import io
import re
from unittest.mock import Mock

import pytest

from skyledger import catalog, settings
from skyledger.climate import heat, rainfall, rolling, trends, water
from skyledger.ingest.daily import deduplicate
from skyledger.plans.warehouse import load_location_days
from skyledger.quality import continuity
from skyledger.sources.tables import read_location_days, read_table, table_path
from tests.compare import assert_rows, to_tuples

QUERIES = catalog.queries()

DISTRICT_SUMMARIES = [
    "district_radiation_exceedance",
    "seasonal_evapotranspiration",
    "hot_month_share",
    "precipitation_month_matrix",
    "district_wind_rose",
    "monthly_anomalies",
]

# Measure columns required by each per-location time series query.
SERIES_COLUMNS = {
    "temperature_gap_fill": {"temperature_2m_mean"},
    "heat_waves": {"temperature_2m_max"},
    "record_highs": {"temperature_2m_max"},
    "growing_degree_days": {"temperature_2m_mean"},
    "annual_rainfall_indices": {"precipitation_sum"},
    "rainy_seasons": {"precipitation_sum"},
    "soil_water_balance": {"precipitation_sum", "evapotranspiration"},
    "rolling_30_day_weather": {
        "precipitation_hours",
        "temperature_2m_mean",
        "temperature_2m_max",
    },
}


def explain(df):
    with (
        settings.overridden(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ),
        contextlib.redirect_stdout(io.StringIO()) as stdout,
    ):
        df.explain()
    # An executed DataFrame prints its final AQE plan first, followed by the initial plan.
    return stdout.getvalue().split("== Initial Plan ==")[-1]


@pytest.fixture
def plan_of(spark, data_dir, as_if_huge):
    return lambda name: explain(QUERIES[name](spark, data_dir))


def get_observation_scan_columns(plan):
    schemas = re.findall(r"observations\.parquet.*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_plan_before_first_shuffle(plan):
    return plan.split("observations.parquet")[0].rsplit("Exchange", 1)[1]


def assert_aggregates_before_joining(plan):
    [columns] = get_observation_scan_columns(plan)
    assert len(columns) <= 5
    assert "HashAggregate(keys=[location_id" in get_plan_before_first_shuffle(plan)
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize("name", DISTRICT_SUMMARIES)
def test_summaries_aggregate_before_join_without_forcing_broadcast(plan_of, name):
    assert_aggregates_before_joining(plan_of(name))


def test_warming_trend_aggregates_before_join_and_checkpoint(plan_of, monkeypatch):
    checkpoint_spy = Mock(side_effect=trends.pin)
    monkeypatch.setattr(trends, "pin", checkpoint_spy)
    plan = plan_of("warming_trend")
    assert_aggregates_before_joining(explain(*checkpoint_spy.call_args.args))
    assert not re.search("Cartesian|Python|Arrow", plan)
    salting_plans = re.findall(r"BroadcastExchange.*\n.*LocalTableScan \[_key", plan)
    assert plan.count("BroadcastExchange") == len(salting_plans)


@pytest.mark.parametrize("name", SERIES_COLUMNS)
def test_series_prune_columns_and_aggregate_by_day_before_window(plan_of, name):
    plan = plan_of(name)
    assert get_observation_scan_columns(plan) == [
        {"row_no", "location_id", "date", *SERIES_COLUMNS[name]}
    ]
    assert "partial_max_by" in get_plan_before_first_shuffle(plan)
    assert plan.count("Exchange") == 2
    assert plan.count("RLIKE") == 1
    assert not re.search("SinglePartition|SortAggregate|Python|Arrow", plan)


def test_series_avoid_shuffle_on_bucketed_table(spark, data_dir):
    observations_path = table_path(data_dir, "observations")
    bucketed_df = load_location_days(
        spark, observations_path, "bucketed_days", input_format="parquet"
    )
    analyses = [
        *[
            heat.heat_waves,
            heat.record_highs,
            heat.growing_degree_days,
            rolling.trailing_weather,
        ],
        *[rainfall.annual_indices, rainfall.return_levels],
        *[water.drought_index, water.soil_water_balance],
        *[continuity.reporting_gaps, continuity.monthly_completeness],
        *[continuity.stuck_runs, continuity.fill_temperature_gaps],
    ]
    for analysis in analyses:
        assert "Exchange" not in explain(analysis(bucketed_df)), analysis.__name__
    assert_rows(
        heat.heat_waves(bucketed_df),
        to_tuples(heat.heat_waves(read_location_days(spark, data_dir))),
    )


def test_deduplication_shuffles_once_without_partial_aggregation(spark, data_dir):
    plan = explain(deduplicate(read_table(spark, data_dir, "observations")))
    assert "Aggregate" not in get_plan_before_first_shuffle(plan)
    assert plan.count("Exchange") == 1
    assert [len(columns) for columns in get_observation_scan_columns(plan)] == [10]


def test_lookup_too_large_to_broadcast_uses_salted_join(plan_of):
    assert re.search(
        r"SortMergeJoin \[location_id#\d+, _salt", plan_of("measure_correlations")
    )
