"""Test data quality reports and upload audits on synthetic, deliberately corrupted rows."""

import math
from datetime import date

import pytest

from skyledger.errors import RejectedInputError
from skyledger.schemas import MEASURES
from tests import build
from tests.compare import assert_rows

VALID_OBSERVATION = {
    "location_id": "7",
    "date": "1/5/2016",
    **dict.fromkeys(MEASURES, 20.0),
    "temperature_2m_min": 20.0,
    "daylight_duration": 20.0,
}


def make_location_rows(*id_name_pairs):
    return [
        {"location_id": location_id, "city_name": name}
        for location_id, name in id_name_pairs
    ]


def delivered(*file_contents):
    return [
        {"file_id": file_id, "file_name": "a.csv", "line_no": line_no, "line": line}
        for file_id, lines in enumerate(file_contents, 1)
        for line_no, line in enumerate(lines, 1)
    ]


def test_location_lookup(run_query):
    location_rows = make_location_rows(
        ("a", "Old"), ("a", "elm"), ("a", "Elm"), ("a", "Elm"), (None, "Lost")
    )
    location_rows += [
        {"location_id": "b", "city_name": "Oak", "elevation": 5},
        *make_location_rows(("b", None)),
    ]
    result = run_query(
        "location_lookup", locations=location_rows + make_location_rows(("b ", "Fir"))
    )
    expected = [("a", "Elm", None, 4, "elm"), ("b", None, None, 2, "Oak")]
    assert_rows(
        result.drop("latitude", "longitude"), [*expected, ("b ", "Fir", None, 1, None)]
    )


def test_location_match_audit(run_query):
    result = run_query(
        "location_match_audit",
        observations=[
            {"location_id": location_id} for location_id in ("7", "7", "07", None, "8")
        ],
        locations=make_location_rows(
            ("7", "Elm"), ("8", "Oak"), ("8", None), ("9", None), (None, "Lost")
        ),
    )
    expected = [
        ("7", "Elm", 2, "matched"),
        ("8", None, 1, "unnamed"),
        ("9", None, 0, "silent"),
    ]
    assert_rows(
        result, [*expected, ("07", None, 1, "unlisted"), (None, None, 1, "unlisted")]
    )


def test_validation_rules_at_boundary_values(run_query):
    cases = [
        (
            {
                "temperature_2m_min": -90,
                "temperature_2m_max": 60,
                "precipitation_hours": 24,
            },
            [],
        ),
        (
            {
                "temperature_2m_min": None,
                "daylight_duration": math.nan,
                "wind_speed_max": 0,
            },
            [],
        ),
        ({"location_id": "07", "date": "2/30/2016"}, ["unlisted_location", "bad_date"]),
        ({"temperature_2m_max": math.inf}, ["missing_measure"]),
        ({"temperature_2m_mean": 60.1}, ["temperature_range", "temperature_order"]),
        (
            {"precipitation_hours": 24.1, "wind_speed_max": -1},
            ["hours_range", "negative_measure"],
        ),
        ({"sunshine_duration": 20.1}, ["sunshine_over_daylight"]),
    ]
    rows = [VALID_OBSERVATION | overrides for overrides, _ in cases]
    result = run_query(
        "observation_validation",
        observations=rows,
        locations=make_location_rows(("7", None)),
    )
    expected = [
        (row_no, rule) for row_no, (_, rules) in enumerate(cases, 1) for rule in rules
    ]
    assert_rows(result.drop("location_id"), expected)


def test_observation_repair_changes_only_repairable_values(run_query):
    repair_cases = [
        ("location_id", " 007.0", "7"),
        ("date", "2016-01-05", "01/05/2016"),
        ("date", "13/1/2016", "1/13/2016"),
        ("date", "1/5/2016 12:00", "1/5/2016"),
        ("temperature_2m_mean", 68.0, "20.0"),
        ("wind_speed_max", -1.0, None),
    ]
    unchanged_cases = [
        ("location_id", "07"),
        ("location_id", "08"),
        ("date", "30/2/2016"),
    ]
    unchanged_cases += [
        ("date", None),
        ("temperature_2m_mean", 69.0),
        ("wind_speed_max", -2.0),
    ]
    rows = [
        VALID_OBSERVATION | {column: value}
        for column, value, *_ in repair_cases + unchanged_cases
    ]
    rows.append(
        VALID_OBSERVATION | {"temperature_2m_min": 25.0, "temperature_2m_max": -1.0}
    )
    location_rows = make_location_rows(("7", "Elm"), ("07", "Oak"))
    expected = [
        (row_no, column, str(old), new)
        for row_no, (column, old, new) in enumerate(repair_cases, 1)
    ]
    expected += [(13, "temperature_2m_min", "25.0", "-1.0")]
    expected += [(13, "temperature_2m_max", "-1.0", "25.0")]
    assert_rows(
        run_query("observation_repair", observations=rows, locations=location_rows),
        expected,
    )


def test_location_metadata_audit(run_query):
    columns = (
        "location_id city_name latitude longitude elevation utc_offset_seconds".split()
    )
    cases = {
        ("date line", "Elm", 90, 180, 0, -12 * 3600): [],
        ("four hours off", "Elm", 1, 0, 0, 4 * 3600): [],
        ("further off", "Oak", 2, 0, 0, 4 * 3600 + 1): [
            "clock_mismatch",
            "name_variant",
        ],
        ("swapped", "oak ", 91, 5, 0, 0): ["swapped_position", "name_variant"],
        ("bare", None, None, 5, None, None): ["no_name", "no_elevation", "no_position"],
        ("twin", "Fir", 3, 3, 0, None): ["shared_position"],
        ("other twin", "Yew", 3, 3, 0, 0): ["shared_position"],
    }
    location_rows = make_location_rows(("date line", "ELM")) + [
        dict(zip(columns, case)) for case in cases
    ]
    expected = [
        (case[0], problem) for case, problems in cases.items() for problem in problems
    ]
    assert_rows(run_query("location_metadata_audit", locations=location_rows), expected)


def test_reporting_gaps_and_monthly_completeness(run_query):
    rows = [
        VALID_OBSERVATION | {"date": day}
        for day in ("1/30/2016", "1/31/2016", "2/30/2016", "3/1/2016")
    ]
    rows.append(VALID_OBSERVATION | {"date": "01/31/2016", "wind_speed_max": None})
    gaps_df = run_query("reporting_gaps", observations=rows)
    assert_rows(gaps_df, [("7", date(2016, 2, 1), date(2016, 2, 29), 29)])
    completeness_df = run_query("monthly_completeness", observations=rows).drop(
        "location_id", "year"
    )
    assert_rows(
        completeness_df,
        [(1, 31, 2, 1, 100 / 31), (2, 29, 0, 0, 0.0), (3, 31, 1, 1, 100 / 31)],
    )


def test_stuck_sensor_requires_five_consecutive_identical_readings(run_query):
    speeds = [3.0] * 5 + [3.01] * 4 + [None] + [3.01] * 4
    rows = build.daily(
        "a", date(2015, 12, 30), wind_speed_max=speeds, precipitation_hours=[0] * 14
    )
    expected = [("a", "wind_speed_max", date(2015, 12, 30), date(2016, 1, 3), 5, 3.0)]
    assert_rows(run_query("stuck_sensor_runs", observations=rows), expected)


def test_interpolates_gaps_of_up_to_seven_days(run_query):
    temperatures = [None, 10.0, *[None] * 7, 18.0, *[None] * 8, 0.0, None]
    rows = build.daily("a", date(2016, 1, 1), temperature_2m_mean=temperatures)
    result = run_query("temperature_gap_fill", observations=rows[:4] + rows[6:])
    assert_rows(
        result, [("a", date(2016, 1, day), 7, 8.0 + day) for day in range(3, 10)]
    )


def test_timeliness_measures_first_report_delay_from_local_midnight(run_query):
    arrivals = [(1, -3 - 1 / 7200), (1, 50), (2, 46), (3, 71), (4, 70)]
    feed = [
        build.message(n, hour, "report", f"7/{day}/2018")
        for n, (day, hour) in enumerate(arrivals)
    ]
    feed += [build.message(9, 0, "correction", "7/3/2018")]
    feed += [build.message(10, 0, "report", "7/3/2018", "no clock")]
    location_rows = [
        {"location_id": "a", "city_name": "Elm", "utc_offset_seconds": 7200}
    ]
    location_rows += make_location_rows(("no clock", "Elm"))
    result = run_query(
        "reporting_timeliness", observation_feed=feed, locations=location_rows
    )
    assert_rows(result, [("Elm", 2018, 7, 4, 1, 0, 90_000, 90_000)])


def test_deduplication_keeps_latest_version_including_nulls(run_query):
    wind_readings = [
        ("1/5/2016", 3),
        ("01/05/2016", None),
        ("1/6/2016", math.nan),
        ("1/6/2016", None),
    ]
    rows = [
        VALID_OBSERVATION | {"date": day, "wind_speed_max": speed}
        for day, speed in wind_readings
    ]
    result = run_query("observation_dedup", observations=rows)
    result = result.select("row_no", "wind_speed_max", "versions", "conflicting")
    assert_rows(result, [(2, None, 2, True), (4, None, 2, False)])


def test_upload_file_audit(run_query):
    valid_line = "7,1/5/2016" + ",1" * 17
    lines = [
        "head",
        valid_line + "\r",
        valid_line[:-2],
        "",
        ",x" + valid_line[10:],
        "7,x" + valid_line[10:],
        valid_line + "e3",
    ]
    result = run_query(
        "upload_file_audit", upload_lines=delivered(lines, ["head"], lines)
    )
    expected_counts = (6, 1, 2, 1, 1, 1)
    assert_rows(
        result,
        [(1, *expected_counts, None), (2, *[0] * 6, None), (3, *expected_counts, 1)],
    )


def test_schema_inference(run_query):
    lines = delivered(['"a,b",c,d,e', "1,1,1,", '-2,"2.5",trace', "3"])
    expected = [(0, "a,b", "integer", 3, 0), (1, "c", "double", 2, 0)]
    expected += [(2, "d", "string", 2, 1), (3, "e", "string", 0, 0)]
    result = run_query("partner_schema_inference", partner_lines=lines)
    assert_rows(result.drop("file_id"), expected)


def test_detects_truncated_lines_and_files(run_query, as_if_huge):
    full_file = ["head", *[f"{i}" + "," * 18 for i in range(500)]]
    raw_rows = delivered(
        full_file[:450], full_file[:1], full_file, full_file[:2] + [""], full_file[:450]
    )
    raw_rows = [
        row | {"line_no": 2 * row["line_no"] - 1} if row["file_id"] == 3 else row
        for row in raw_rows
    ]
    prepared_rows = delivered(["head", '"Elm, Upper"' + "," * 8, "," * 9], ["head"])
    tables = {"upload_lines": raw_rows, "partner_lines": prepared_rows}
    expected = [("raw", file_id, 450, "short_file", 19, 3) for file_id in (1, 5)]
    truncated_lines = [
        ("raw", 4, 3, 1),
        ("prepared", 1, 1, 1),
        ("prepared", 1, 2, 9),
        ("prepared", 2, 1, 1),
    ]
    expected += [(*line[:3], "short_line", line[3], None) for line in truncated_lines]
    assert_rows(run_query("truncated_delivery_check", **tables), expected)
    with pytest.raises(RejectedInputError, match="cut off"):
        run_query("truncated_delivery_check", {"strict": True}, **tables)
