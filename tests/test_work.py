"""Tests that incremental updates stay cheap and large inputs need few scans and shuffles."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.ingest.daily import DailyTable, deduplicate
from skyledger.ingest.district_months import DistrictMonths
from skyledger.operators.moments import compute_pairwise_moments
from skyledger.plans import prepare, reports
from skyledger.quality.validation import split_observations
from skyledger.schemas import MEASURES
from skyledger.sources import weather_files
from skyledger.sources.tables import stream_table
from skyledger.streaming.audit import CorrectionPairs, ReportingSessions
from skyledger.streaming.conditions import DrySpells, LatestConditions
from skyledger.streaming.reports import DistrictMonthlyStats
from tests import build
from tests.compare import assert_rows
from tests.work import measured

PLACES = [{"location_id": str(n), "city_name": f"District {n // 2}"} for n in range(24)]
HISTORY = [
    row
    for location in PLACES
    for row in build.daily(
        location["location_id"],
        date(2015, 1, 1),
        precipitation_hours=([0] * 60 + [1] * 60) * 8,
    )
]
ROWS_PER_MONTH = 31 * len(PLACES)


@pytest.fixture
def no_broadcast(spark, as_if_huge):
    with settings.overridden(spark, {settings.ROWS_PER_TASK: "100000"}):
        yield


@pytest.fixture
def network(spark, no_broadcast):
    return build.create_dataframe(
        spark, "observations", HISTORY
    ), build.create_dataframe(spark, "locations", PLACES)


def make_single_message_batch(kind="correction", day="3/5/2016"):
    return [build.message(10**6, 10**5, kind, day, "3", precipitation_hours=5.0)]


def test_deduplicate_avoids_shuffling_all_rows_of_skewed_key(spark, as_if_huge):
    base_row = {"location_id": "a", "date": "1/5/2016"}
    rows = [base_row | {"wind_speed_max": float(n)} for n in range(3000)]
    rows += [base_row | {"date": "1/6/2016", "wind_speed_max": 1.0}] * 2
    with measured(spark) as metrics:
        result = deduplicate(
            build.create_dataframe(spark, "observations", rows)
        ).toArrow()
    result = result.select(["row_no", "wind_speed_max", "versions", "conflicting"])
    assert_rows(result, [(3000, 2999.0, 3000, True), (3002, 1.0, 2, False)])
    assert metrics.shuffled < len(rows) / 5


def test_merge_reads_and_shuffles_only_affected_month(spark, network, tmp_path):
    daily = DailyTable(spark, tmp_path)
    daily.load_archive(network[0])
    with measured(spark) as merge_metrics:
        daily.apply_messages(
            build.create_dataframe(
                spark, "observation_feed", make_single_message_batch()
            )
        )
    with measured(spark) as read_metrics:
        assert daily.read().toArrow().num_rows == len(HISTORY)
    assert (
        merge_metrics.read <= ROWS_PER_MONTH
        and read_metrics.shuffled <= ROWS_PER_MONTH + 2
    )


def test_refresh_reads_only_affected_month(spark, network, tmp_path):
    stats = DistrictMonths(spark, tmp_path)
    stats.load_archive(*network)
    with measured(spark) as metrics:
        stats.refresh(
            network[1],
            build.create_dataframe(
                spark, "observation_feed", make_single_message_batch()
            ),
        )
    assert metrics.read <= 3 * ROWS_PER_MONTH
    [row] = stats.read().filter("refreshed").collect()
    assert row[:5] == ("District 1", 2016, 3, 62, 66.0)


@pytest.mark.parametrize("broadcast_limit", ["-1", "64m"])
def test_large_refresh_scales_task_count_with_daily_row_count(
    spark, network, tmp_path, broadcast_limit
):
    stats = DistrictMonths(spark, tmp_path)
    stats.load_archive(*network)
    month_start_rows = [
        row for row in HISTORY if "/1/" in row["date"] and int(row["location_id"]) % 2
    ]
    feed = [
        build.message(
            n, 0, "correction", row["date"], row["location_id"], precipitation_hours=5.0
        )
        for n, row in enumerate(month_start_rows)
    ]
    overrides = {
        settings.ROWS_PER_TASK: "1000",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings.overridden(spark, overrides), measured(spark) as metrics:
        stats.refresh(
            network[1], build.create_dataframe(spark, "observation_feed", feed)
        )
    assert metrics.per_task < 1500
    totals = (
        stats.read()
        .filter("refreshed")
        .groupBy()
        .sum("location_days", "total_precipitation")
    )
    stored_hours, replaced_hours = (
        sum(row["precipitation_hours"] for row in rows)
        for rows in (HISTORY, month_start_rows)
    )
    assert_rows(
        totals, [(len(HISTORY), stored_hours - replaced_hours + 5.0 * len(feed))]
    )


@pytest.mark.parametrize(
    "kind",
    [
        DistrictMonthlyStats,
        CorrectionPairs,
        DrySpells,
        ReportingSessions,
        LatestConditions,
    ],
)
def test_single_message_micro_batch_reads_fraction_of_history(
    spark, network, tmp_path, kind
):
    job = kind(
        spark, tmp_path / "out", *network[1 : 1 + (kind is DistrictMonthlyStats)]
    )
    initial_batch = [
        build.message(n, 40 * (n % 960 // 120), "report", row["date"]) | row
        for n, row in enumerate(HISTORY)
    ]
    retraction = make_single_message_batch("retraction", HISTORY[-1]["date"])
    for messages in (
        initial_batch,
        (
            retraction
            if kind is LatestConditions
            else make_single_message_batch(day="1/9/2015")
        ),
    ):
        build.append_stream_file(tmp_path / "in", "observation_feed", messages)
        with measured(spark) as metrics:
            job.catch_up(stream_table(spark, tmp_path / "in", "observation_feed"))
    assert metrics.read < len(HISTORY) / 10
    for batch_dir in (tmp_path / "out").glob("*/changes/batch=2"):
        assert 0 < spark.read.parquet(str(batch_dir)).count() <= 2


def test_preparation_scans_raw_csv_twice_and_report_scans_input_once(
    spark, network, tmp_path
):
    raw_paths = f"{tmp_path}/observations", f"{tmp_path}/locations"
    for df, path in zip(network, raw_paths):
        weather_files.write_raw(df, path)
    with measured(spark) as preparation_metrics:
        prepare.prepare_weather(spark, *raw_paths, f"{tmp_path}/weather")
    with measured(spark) as report_metrics:
        reports.peak_precipitation_month(
            spark, f"{tmp_path}/weather", f"{tmp_path}/peak"
        )
    assert preparation_metrics.read_from_csv == pytest.approx(
        2 * len(HISTORY), rel=0.01
    )
    assert report_metrics.read_from_csv == pytest.approx(len(HISTORY), rel=0.01)


def test_validation_write_memory_is_independent_of_row_count(spark, tmp_path):
    valid_row = {"location_id": "1", "date": "1/5/2016", **dict.fromkeys(MEASURES, 1.0)}
    template = build.create_dataframe(
        spark, "observations", [valid_row, valid_row | {"date": None}]
    ).coalesce(1)
    locations = build.create_dataframe(spark, "locations", PLACES)
    peak_memory_bytes = []
    for copies in (10, 50_000):
        df = template.withColumn(
            "row_no", F.explode(F.sequence(F.lit(1), F.lit(copies)))
        )
        with measured(spark) as metrics:
            output_dfs = split_observations(df, locations, f"{tmp_path}/{copies}")
        assert [output_df.count() for output_df in output_dfs] == [copies, copies]
        peak_memory_bytes.append(metrics.writing_bytes)
    assert peak_memory_bytes[0] == peak_memory_bytes[1]


def test_moments_of_interleaved_groups_shuffle_at_most_input_row_count(spark):
    measure_cols = [F.rand(seed).alias(name) for seed, name in enumerate(MEASURES)]
    df = spark.range(8000, numPartitions=8).select(
        (F.col("id") % 1000).alias("group"), *measure_cols
    )
    with measured(spark) as metrics:
        assert (
            compute_pairwise_moments(df, ["group"], MEASURES).toArrow().num_rows
            == 21 * 1000
        )
    assert metrics.shuffled <= 8000
