"""Tests for streaming jobs across micro-batches: late data, duplicates, crashes and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import catalog
from skyledger.sources.stored import AppendTable
from skyledger.sources.tables import stream_table
from skyledger.streaming.audit import CorrectionPairs, ReportingSessions
from skyledger.streaming.conditions import DrySpells, LatestConditions, RecordAlerts
from skyledger.streaming.preparation import PrepareReports
from skyledger.streaming.reports import WeeklyMaxima
from tests import awkward, build
from tests.build import append_stream_file, message
from tests.compare import assert_rows, assert_same_table, run_sql, get_sql_statements

QUERIES = catalog.queries("streaming")


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that adds a feed file, runs a job until caught up and returns its result."""

    def run_job(job, *messages):
        append_stream_file(tmp_path / "in", "observation_feed", messages)
        return job.catch_up(stream_table(spark, tmp_path / "in", "observation_feed"))

    return run_job


@pytest.fixture
def locations(spark):
    return build.create_dataframe(
        spark, "locations", [{"location_id": "a", "city_name": "Elm"}]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    append_stream_file(data_dir, "observations", awkward.observations())
    append_stream_file(data_dir, "locations", awkward.locations())
    append_stream_file(data_dir, "partner_lines", [])
    feed = awkward.feed()
    lines = awkward.upload_lines()
    original_append = AppendTable.append

    def append_and_crash(table, df, batch):
        original_append(table, df, batch)
        raise InterruptedError

    append_stream_file(data_dir, "observation_feed", feed[:1200])
    append_stream_file(data_dir, "upload_lines", lines[:300])
    QUERIES[name](spark, data_dir, output_dir)

    append_stream_file(data_dir, "observation_feed", feed[1000:])
    append_stream_file(data_dir, "upload_lines", lines[300:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", append_and_crash)
        QUERIES[name](spark, data_dir, output_dir)
    assert_same_table(
        QUERIES[name](spark, data_dir, output_dir),
        run_sql(get_sql_statements()[name], data_dir),
    )


def test_backlog_is_processed_one_file_per_micro_batch(spark, tmp_path, locations):
    bad_date_report = message(2, 0, "report", "2018-07-01")
    for messages in ([message(1, 0, "report", "7/1/2018"), bad_date_report],) * 2:
        append_stream_file(tmp_path / "in", "observation_feed", messages)
    job = PrepareReports(spark, tmp_path / "out", locations)
    weather = job.catch_up(
        stream_table(spark, tmp_path / "in", "observation_feed", batch_bytes=1)
    )
    assert job.weather.batches() == [1, 2]
    assert_rows(weather.select("message_id", "district", "month"), [(1, "Elm", 7)])
    assert_rows(job.quarantine.read().select("message_id", "date"), [(2, "2018-07-01")])


def test_running_job_processes_new_files(spark, tmp_path):
    append_stream_file(
        tmp_path / "in", "observation_feed", [message(1, 0, "report", "7/1/2018")]
    )
    job = LatestConditions(spark, tmp_path / "out")
    query = job.start(
        stream_table(spark, tmp_path / "in", "observation_feed"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        new_df = build.create_dataframe(
            spark, "observation_feed", [message(2, 1, "report", "7/2/2018")]
        )
        new_df.coalesce(1).write.parquet(
            f"{tmp_path}/in/observation_feed.parquet", mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("message_id"), [(2,)])


def test_job_rejects_existing_tables_without_checkpoint(
    spark, tmp_path, send, locations
):
    job = PrepareReports(spark, tmp_path / "out", locations)
    report = message(1, 0, "report", "7/1/2018")
    job.quarantine.append(
        build.create_dataframe(spark, "observation_feed", [report]), 1
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        send(job, report)


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, tmp_path, "observation_feed")


def test_record_alerts_require_loaded_archive(spark, tmp_path, send):
    with pytest.raises(StreamingQueryException, match="load_archive"):
        send(RecordAlerts(spark, tmp_path / "out"), message(1, 0, "report", "7/1/2018"))


def test_latest_conditions_fall_back_to_earlier_day_after_retraction(
    spark, tmp_path, send
):
    job = LatestConditions(spark, tmp_path / "out")
    steps = [
        ([message(1, 5, "report", "7/2/2018")], [(1,)]),
        ([message(2, 9, "report", "7/1/2018")], [(1,)]),
        ([message(3, 7, "retraction", "7/2/2018")], [(2,)]),
        (
            [
                message(4, 6, "correction", "7/2/2018"),
                message(5, 9, "retraction", "07/01/2018"),
            ],
            [],
        ),
    ]
    for messages, expected in steps:
        assert_rows(send(job, *messages).select("message_id"), expected)


def test_late_messages_merge_split_and_end_dry_spells(spark, tmp_path, send):
    def make_report(message_id, day, hours):
        date_str = f"7/{day}/2018"
        return message(
            message_id, message_id, "report", date_str, precipitation_hours=hours
        )

    job = DrySpells(spark, tmp_path / "out")
    assert send(
        job, *[make_report(n, n, 0) for n in (24, 25, 26, 28, 29, 30, 31)]
    ).isEmpty()
    assert_rows(
        send(job, make_report(40, 27, 0)),
        [("a", date(2018, 7, 24), date(2018, 7, 31), 8, True)],
    )
    assert_rows(
        send(job, make_report(41, 30, 2)),
        [("a", date(2018, 7, 24), date(2018, 7, 29), 6, False)],
    )
    assert send(job, message(42, 42, "retraction", "7/26/2018")).isEmpty()


def test_late_message_merges_two_sessions(spark, tmp_path, send):
    job = ReportingSessions(spark, tmp_path / "out")
    first, middle, last = (message(n, 36 * n, "report", None) for n in range(3))
    assert send(job, first, last).count() == 2
    assert_rows(send(job, middle, first), [("a", first["sent_at"], last["sent_at"], 3)])


def test_correction_is_rematched_to_late_arriving_report(spark, tmp_path, send):
    job = CorrectionPairs(spark, tmp_path / "out")
    assert send(job, message(9, 3, "correction", "7/1/2018")).isEmpty()
    for report_id, hour, delay_seconds in ((1, 1, 7200), (2, 3, 0)):
        pairs = send(job, message(report_id, hour, "report", "7/1/2018"))
        pairs = pairs.select("correction_id", "report_id", "delay_seconds")
        assert_rows(pairs, [(9, report_id, delay_seconds)])


def test_report_at_deadline_is_routed_to_late_table(spark, tmp_path, send, locations):
    job = WeeklyMaxima(spark, tmp_path / "out", locations)
    on_time = message(1, 239.999, "report", "7/8/2018", temperature_2m_max=30)
    late = message(2, 240, "report", "7/2/2018", temperature_2m_max=40)
    assert_rows(send(job, on_time, late), [("Elm", date(2018, 7, 2), 1, 1, 30.0)])
    assert_rows(job.late.read().select("message_id"), [(2,)])
