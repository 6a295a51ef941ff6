"""Tests that sketch and sample estimates match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from skyledger.approx import queries, sketches
from skyledger.schemas import MEASURES
from skyledger.weather.sql import WITH_TABLES
from tests.compare import assert_rows, run_sql, to_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_reference_rows(input_dir, table_name):
    return run_sql(f"{WITH_TABLES} SELECT * FROM {table_name}", input_dir).to_pandas()


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    estimates = {
        row[:3]: row[3:]
        for row in to_tuples(queries.approx_measure_quantiles(spark, folder))
    }
    for district, district_pdf in load_reference_rows(folder, "dated_weather").groupby(
        "district"
    ):
        for measure in MEASURES:
            values = district_pdf[measure].dropna().to_numpy()
            previous = -math.inf
            for percentile in (5, 50, 95, 99) if len(values) else ():
                count, estimate = estimates.pop((district, measure, percentile))
                assert count == len(values)
                assert max(previous, values.min()) <= estimate <= values.max()
                assert 100 * np.mean(values < estimate) <= percentile + 1
                assert 100 * np.mean(values <= estimate) >= percentile - 1
                previous = estimate
    assert not estimates


def test_coverage_is_within_five_percent_and_reproducible_from_sketches(
    spark, folder, tmp_path
):
    estimates = to_tuples(queries.approx_network_coverage(spark, folder, str(tmp_path)))
    assert_rows(
        sketches.coverage_by_period(spark.read.parquet(str(tmp_path))), estimates
    )

    reference_pdf = load_reference_rows(folder, "located")
    periods = {"all": reference_pdf}
    periods |= {f"{year:04d}": group for year, group in reference_pdf.groupby("year")}
    periods |= {
        f"{y:04d}-{m:02d}": group
        for (y, m), group in reference_pdf.groupby(["year", "month"])
    }
    assert sorted(row[0] for row in estimates) == sorted(periods)
    for period, row_count, *distinct_counts in estimates:
        assert row_count == len(periods[period])
        for estimate, key in zip(
            distinct_counts, (["location_id"], ["location_id", "obs_date"])
        ):
            exact_count = len(periods[period].drop_duplicates(key))
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_sampled_share_is_within_five_standard_errors(spark, folder, tmp_path):
    estimates = to_tuples(queries.sampled_radiation_share(spark, folder, str(tmp_path)))
    by_month = dict(list(load_reference_rows(folder, "dated_weather").groupby("month")))
    sampled_ids = spark.read.parquet(str(tmp_path)).select("row_no").toPandas().row_no
    assert sorted(row[0] for row in estimates) == sorted(by_month)
    for month, row_count, sample_size, estimate in estimates:
        is_high = by_month[month].shortwave_radiation > 15
        in_sample = by_month[month].row_no.isin(sampled_ids)
        assert row_count == len(is_high)
        assert sample_size == in_sample.sum() == math.ceil(len(is_high) / 10)
        assert estimate == pytest.approx(100 * is_high[in_sample].mean())
        assert abs(estimate - 100 * is_high.mean()) <= 250 / math.sqrt(sample_size)
