"""Tests for stored tables and the merges and loads that populate them."""

import math
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.errors import RejectedInputError
from skyledger.ingest import partners, uploads
from skyledger.ingest.daily import DailyTable
from skyledger.ingest.district_months import DistrictMonths
from skyledger.ingest.sql import OBSERVATION_UPSERT
from skyledger.quality.validation import split_observations
from skyledger.sources import workspace
from skyledger.sources.csv_files import write_csv_and_reopen
from skyledger.sources.deliveries import collect_lines
from skyledger.sources.stored import AppendTable, KeyedTable
from skyledger.sources.tables import read_network, read_table
from tests import awkward, build
from tests.compare import assert_rows, assert_same_table, run_sql, to_tuples

FIELDS = {"key": "string", "value": "bigint"}


def pairs(spark, *rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(FIELDS))
    )


def test_append_is_idempotent_and_ignores_incomplete_batches(spark, tmp_path):
    table = AppendTable(spark, tmp_path, FIELDS)
    assert table.read().isEmpty()
    table.append(pairs(spark, ("a", 1)), 1)
    table.append(pairs(spark, ("replayed", 1)), 1)
    table.append(pairs(spark, ("half written", 2)), 2)
    Path(table.folder(2), "_SUCCESS").unlink()
    assert_rows(table.read(), [("a", 1)])
    table.append(pairs(spark, ("b", 2)), 2)
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_keys_are_replaced_and_deleted_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, FIELDS, ["key"], snapshot_every=3)
    table.create(pairs(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.create(pairs(spark, ("ignored", 0)))
    table.upsert(pairs(spark, ("a", 5), ("d", 6), ("d", 7)))
    table.replace(pairs(spark, ("b", 0), ("d", 0)), pairs(spark, ("d", 8)))
    assert_rows(table.read(), [("a", 5), ("c", 4), ("d", 8)])
    assert table.superseded_folders() == []

    table.upsert(pairs(spark, ("e", 9)))
    table.upsert(pairs(spark, ("b", 10)))
    table.upsert(pairs(spark, ("a", -1)), batch=2)
    assert table.version() == 4
    assert_rows(table.read(), [("a", 5), ("b", 10), ("c", 4), ("d", 8), ("e", 9)])
    assert_rows(table.read(matching=pairs(spark, ("b", 0)).select("key")), [("b", 10)])
    superseded = table.superseded_folders()
    assert len(superseded) == 4
    active_files = table.read().inputFiles()
    assert not any(
        f"{folder}/" in file for folder in superseded for file in active_files
    )


def test_compaction_and_cleanup_skip_unchanged_partitions_and_preexisting_folders(
    spark, tmp_path
):
    def open_table():
        options = {"partitioning": lambda df: F.length("key"), "snapshot_every": 2}
        return KeyedTable(spark, tmp_path, FIELDS, ["key"], **options)

    open_table().create(pairs(spark, ("a", 0), ("quiet", 0)))
    table = open_table()
    for value in range(1, 9):
        table.upsert(pairs(spark, ("a", value)))
    assert_rows(open_table().read(), [("a", 8), ("quiet", 0)])
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*/part=*")
    ) == [
        "changes/batch=7/part=1",
        "changes/batch=8/part=1",
        "snapshots/batch=0/part=1",
        "snapshots/batch=0/part=5",
        "snapshots/batch=6/part=1",
        "snapshots/batch=8/part=1",
    ]


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, FIELDS, ["key"])
    table.create(pairs(spark, ("a", 1)))
    failing_col = (
        F.when(F.col("id") == 3, F.raise_error("lost"))
        .otherwise(F.col("id"))
        .alias("value")
    )
    with pytest.raises(PySparkException):
        table.upsert(spark.range(4).select(F.lit("a").alias("key"), failing_col))
    assert_rows(table.read(), [("a", 1)])
    table.upsert(pairs(spark, ("a", 2)))
    assert_rows(table.read(), [("a", 2)])


@pytest.mark.parametrize("extra", [[], ["two\nlines", "ends\r", "\r\n"]])
def test_csv_round_trip_preserves_values(spark, tmp_path, extra):
    # Synthetic names covering edge cases that a CSV dialect might corrupt.
    names = [
        "",
        None,
        " pad ",
        '"',
        'a,"b"',
        "back\\",
        "#1",
        "null",
        "\ufeffmark",
        "\x00",
        *extra,
    ]
    values = [0.1 + 0.2, -0.0, 5e-324, 1.7e308, None, math.inf]
    rows = [(name, value) for name in names for value in values]
    assert_rows(
        write_csv_and_reopen(pairs(spark, *rows), str(tmp_path)), rows, tolerance=0
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_output_defaults_to_shared_folder(spark):
    folder = workspace.resolve_output_folder(spark, None, "example")
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_upsert_handles_out_of_order_and_replayed_batches(spark, awkward_dir, tmp_path):
    daily = DailyTable(spark, tmp_path)
    daily.load_archive(read_table(spark, awkward_dir, "observations"))
    messages = sorted(awkward.feed(), key=lambda message: message["sent_at"])
    for batch in (messages[1500:], messages[:700], messages[600:1600], messages[:700]):
        daily.apply_messages(build.create_dataframe(spark, "observation_feed", batch))
    expected = run_sql(OBSERVATION_UPSERT, awkward_dir)
    assert_same_table(daily.read().drop("origin", "sent_at"), expected)


def test_repeated_backfill_leaves_existing_rows_unchanged(spark, awkward_dir, tmp_path):
    daily = DailyTable(spark, tmp_path)
    daily.load_archive(read_table(spark, awkward_dir, "observations"))
    valid_df = uploads.good_lines(
        uploads.validate_lines(read_table(spark, awkward_dir, "upload_lines"))
    )
    daily.backfill(valid_df)
    expected = to_tuples(daily.read())
    daily.backfill(valid_df.withColumn("wind_speed_max", F.lit(999.0)))
    assert_rows(daily.read(), expected)


def test_refresh_writes_only_affected_months_and_deletes_empty_months(spark, tmp_path):
    base_row = {"location_id": "a", "precipitation_hours": 1}
    monthly_rows = [base_row | {"date": f"{month}/1/2016"} for month in (1, 2, 3)]
    observations = build.create_dataframe(spark, "observations", monthly_rows)
    locations = build.create_dataframe(
        spark, "locations", [{"location_id": "a", "city_name": "Elm"}]
    )
    messages = [
        build.message(1, 0, "retraction", "1/1/2016"),
        build.message(2, 5, "report", "2/2/2016", precipitation_hours=4.0),
    ]
    feed = build.create_dataframe(spark, "observation_feed", messages)
    stats = DistrictMonths(spark, tmp_path)
    stats.load_archive(observations, locations)
    expected = [
        ("Elm", 2016, 2, 2, 5.0, None, True),
        ("Elm", 2016, 3, 1, 1.0, None, False),
    ]
    for batch, since, expected_months in (
        (1, None, [(1,), (2,)]),
        (2, messages[1]["sent_at"], [(2,)]),
    ):
        stats.refresh(locations, feed, since)
        assert_rows(stats.read(), expected)
        changes = spark.read.parquet(f"{tmp_path}/changes/batch={batch}")
        assert_rows(changes.select("month"), expected_months)


def test_collect_lines_numbers_lines_across_input_splits(spark, tmp_path):
    deliveries = {
        "z first+1.csv": ["head\r", "", *map(str, range(40))],
        "later.csv": ["only"],
    }
    (tmp_path / "in").mkdir()
    expected = []
    for file_id, (name, lines) in enumerate(deliveries.items(), 7):
        (tmp_path / "in" / name).write_bytes("\n".join(lines).encode())
        os.utime(tmp_path / "in" / name, (file_id, file_id))
        expected += [
            (file_id, name, line_no, line) for line_no, line in enumerate(lines, 1)
        ]
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": "20"}):
        result = collect_lines(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", first_file_id=7
        )
    assert_rows(result, expected)


def test_ingest_accepts_or_quarantines_every_non_header_line(
    spark, awkward_dir, tmp_path
):
    lines = read_table(spark, awkward_dir, "upload_lines")
    for _ in range(2):
        accepted_df = uploads.ingest(lines, tmp_path)
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine")
    key_cols = ["file_id", "line_no"]
    expected = to_tuples(lines.filter("line_no > 1").select(key_cols))
    assert_rows(
        accepted_df.select(key_cols).union(rejected_df.select(key_cols)), expected
    )
    assert {row.reason for row in rejected_df.collect()} == set(
        uploads.REJECTION_REASONS
    )
    assert rejected_df.join(lines, [*key_cols, "line"], "left_anti").isEmpty()


def test_malformed_partner_lines_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path
):
    # Synthetic lines, deliberately malformed to trigger the rejection reasons below.
    reason_by_line = {
        "district,year,month": None,
        "district 9,2016,1,,,,,,,": None,
        '"Elm,2016,1,,,,,,,': "bad_quoting",
        "Elm,2016,1": "wrong_field_count",
        ",2016,1,,,,,,,": "no_district",
        "Elm,2016,Jan,,,,,,,": "bad_year_or_month",
        "Elm,2016,1,trace,,,,,,": "bad_number",
    }
    rows = [
        {"file_id": 1, "line_no": n, "line": line}
        for n, line in enumerate(reason_by_line, 1)
    ]
    lines = build.create_dataframe(spark, "partner_lines", rows)
    with pytest.raises(RejectedInputError):
        partners.load(lines, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())

    assert_rows(partners.load(lines, tmp_path).select("district"), [("district 9",)])
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine").select("line", "reason")
    assert_rows(
        rejected_df,
        [(line, reason) for line, reason in reason_by_line.items() if reason],
    )


def test_validation_writes_each_row_exactly_once_unchanged(
    spark, awkward_dir, tmp_path
):
    observations, locations = read_network(spark, awkward_dir)
    valid_df, invalid_df = split_observations(observations, locations, str(tmp_path))
    assert not valid_df.isEmpty()
    assert invalid_df.filter(F.size("broken_rules") == 0).isEmpty()
    assert_rows(
        valid_df.union(invalid_df.drop("broken_rules")), to_tuples(observations)
    )
