"""Tests for column expressions against fixed cases and Python's arithmetic and CSV writer."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import dates, geo, numbers, text
from skyledger.operators.figures import exact_mean, exact_sum_metric, summarise
from tests.compare import to_tuples

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, arrow_type=None):
    df = spark.createDataFrame(pa.table({"v": pa.array(values, arrow_type)}))
    return [value for (value,) in to_tuples(df.select(column_fn(F.col("v"))))]


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases)))) == cases


def compute_exact_aggregates(spark, values, places=None):
    df = spark.createDataFrame(
        pa.table({"v": pa.array(values, pa.float64())})
    ).repartition(3)
    metrics_df = summarise(
        df, [], sum=exact_sum_metric("v", places), mean=exact_mean("v", places)
    )
    return to_tuples(metrics_df)[0]


def test_date_parsing_accepts_only_valid_dates(spark):
    valid = {
        "1/5/2015": date(2015, 1, 5),
        "01/05/2015": date(2015, 1, 5),
        "2/29/2016": date(2016, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [
        "2/29/2015",
        "13/1/2015",
        "1/5/15",
        "1/5/0000",
        "2015-01-05",
        "1/5/2015\n",
        "",
        None,
    ]
    assert_maps(spark, dates.real_date, valid | dict.fromkeys(invalid))


def test_year_month_is_parsed_without_calendar_validation(spark):
    accepted = {
        "2/30/2015": {"year": 2015, "month": 2},
        "25/??/16": {"year": 16, "month": 25},
        "1//2015/x": {"year": 2015, "month": 1},
    }
    rejected = [
        "2015-01-05",
        "1/5",
        "1/5/2015 0:00",
        "-1/5/2015",
        "1/5/1234567890",
        None,
    ]
    assert_maps(spark, dates.year_month, accepted | dict.fromkeys(rejected))


def test_week_of_month_and_week_start(spark):
    days = [date(2018, 7, day) for day in (1, 2, 7, 8, 28, 29)]
    assert evaluate(spark, dates.week_of_month, days) == [1, 1, 1, 2, 4, 5]
    assert [day.day for day in evaluate(spark, dates.week_start, days)] == [
        25,
        2,
        2,
        2,
        23,
        23,
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values) == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_plain_decimals(spark):
    valid = dict.fromkeys(["0", "-12", "007.50"], True)
    invalid = dict.fromkeys(
        ["", "+1", "1.", ".5", "1e3", " 1", "1\n", "NaN", "٣"], False
    )
    assert_maps(spark, numbers.is_plain_decimal, valid | invalid)


def test_ordinal_uses_th_suffix_above_three(spark):
    assert_maps(
        spark, text.ordinal, {1: "1st", 2: "2nd", 3: "3rd", 11: "11th", 21: "21th"}
    )


def test_two_decimals(spark):
    assert_maps(
        spark, text.two_decimals, {5.0: "5.00", 12345678.9: "12345678.90", None: None}
    )


def test_exact_sums_have_no_floating_point_error(spark):
    assert compute_exact_aggregates(spark, [0.1, 0.2]) == (0.3, 0.15)
    assert compute_exact_aggregates(spark, [1e12, 0.000001, -1e12, None])[0] == 0.000001
    assert compute_exact_aggregates(spark, [None]) == (None, None)


@pytest.mark.parametrize("sign", [1, -1])
def test_rounds_half_away_from_zero(spark, sign):
    assert (
        compute_exact_aggregates(spark, [sign * 1.0, sign * 1.01], places=2)[1]
        == sign * 1.01
    )
    assert compute_exact_aggregates(spark, [sign * 26.9999985])[0] == sign * 26.999999


def test_exact_sum_handles_large_fill_value_without_overflow(spark):
    assert compute_exact_aggregates(spark, [9.96921e36, 1.0]) == (
        9.96921e36,
        9.96921e36 / 2,
    )


@few_examples
@given(st.lists(st.floats(-1e8, 1e8), min_size=20, max_size=60))
def test_exact_aggregates_match_rational_arithmetic(spark, values):
    rounded = [
        Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        for value in values
    ]
    expected_total = Fraction(sum(rounded))
    actual_total, actual_mean = compute_exact_aggregates(spark, values)
    assert actual_total == float(expected_total)
    assert actual_mean == pytest.approx(
        float(expected_total / len(values)), rel=2e-16, abs=1e-20
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=6), min_size=2, max_size=5), min_size=30
    )
)
def test_csv_fields_round_trip_through_stdlib_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    fields = evaluate(
        spark,
        lambda line: F.transform(text.split_csv_fields(line), text.unquote),
        lines,
    )
    assert fields == records
    assert all(evaluate(spark, text.is_well_quoted, lines))


def test_detects_malformed_quoting(spark):
    assert not any(evaluate(spark, text.is_well_quoted, ['"a,b', 'a"b,c', '"a"b,c']))


def test_great_circle_distance_across_antimeridian(spark):
    endpoints = [
        geo.unit_vector(F.lit(0.0), F.lit(longitude)) for longitude in (135.0, -135.0)
    ]
    distance = (
        spark.range(1)
        .select(geo.chord_to_km(geo.chord_distance(*endpoints)))
        .first()[0]
    )
    assert distance == pytest.approx(math.pi * 6371 / 2)
