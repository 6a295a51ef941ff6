"""Entry points that run each streaming job over all available input in a data folder.

Each job stores its checkpoint and tables in `output`. Rerunning with the same folder processes
only new files. If `output` is omitted, the job starts from scratch in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import read_network, read_table, stream_table
from skyledger.sources.workspace import resolve_output_folder
from skyledger.streaming.audit import CorrectionPairs, ReportingSessions
from skyledger.streaming.conditions import DrySpells, LatestConditions, RecordAlerts
from skyledger.streaming.preparation import IngestUploads, PrepareReports
from skyledger.streaming.reports import (
    DistrictMonthlyStats,
    RadiationShare,
    WeeklyMaxima,
)


def stream_prepare_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each incoming daily report to prepared weather exactly once."""
    locations = read_table(spark, data_dir, "locations")
    job = PrepareReports(
        spark, resolve_output_folder(spark, output, "prepared-reports"), locations
    )
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest uploaded observation files and update their district-month totals."""
    locations = read_table(spark, data_dir, "locations")
    job = IngestUploads(
        spark, resolve_output_folder(spark, output, "prepared-uploads"), locations
    )
    return job.catch_up(stream_table(spark, data_dir, "upload_lines"))


def stream_district_monthly_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update district-month statistics from reports, corrections and retractions."""
    locations = read_table(spark, data_dir, "locations")
    job = DistrictMonthlyStats(
        spark, resolve_output_folder(spark, output, "live-stats"), locations
    )
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_radiation_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly percentage of high-radiation days, starting from the archive's counts."""
    observations, locations = read_network(spark, data_dir)
    job = RadiationShare(
        spark, resolve_output_folder(spark, output, "live-radiation"), locations
    )
    job.load_archive(observations)
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_weekly_max(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each district's weekly maximum temperature, storing late reports separately."""
    locations = read_table(spark, data_dir, "locations")
    job = WeeklyMaxima(
        spark, resolve_output_folder(spark, output, "live-weeks"), locations
    )
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each location's most recent day of weather."""
    job = LatestConditions(
        spark, resolve_output_folder(spark, output, "latest-conditions")
    )
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_record_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a report exceeds its location's archived heat record for that month."""
    job = RecordAlerts(spark, resolve_output_folder(spark, output, "record-alerts"))
    job.load_archive(read_table(spark, data_dir, "observations"))
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_dry_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each location's runs of five or more consecutive dry days."""
    job = DrySpells(spark, resolve_output_folder(spark, output, "dry-spells"))
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each location's messages to reveal reporting gaps."""
    job = ReportingSessions(spark, resolve_output_folder(spark, output, "sessions"))
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_correction_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each correction to the report that it amends, as an audit trail."""
    job = CorrectionPairs(spark, resolve_output_folder(spark, output, "corrections"))
    return job.catch_up(_read_observation_feed(spark, data_dir))


def _read_observation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "observation_feed")
