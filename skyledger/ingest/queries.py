"""Ingestion and merge jobs that read their input tables from a data folder.

Jobs that persist tables write under `output`, or under a new folder in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.ingest import partners, truncation, uploads
from skyledger.ingest.daily import DailyTable, deduplicate
from skyledger.ingest.district_months import DistrictMonths
from skyledger.sources.tables import read_network, read_table, write_table
from skyledger.sources.workspace import resolve_output_folder


def upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse uploaded observation files into typed rows and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "upload_lines")
    return uploads.ingest(lines, resolve_output_folder(spark, output, "uploads"))


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected lines in each uploaded file, and identify duplicate files."""
    return uploads.audit_files(read_table(spark, data_dir, "upload_lines"))


def partner_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load prepared partner files, dropping repeated headers and quarantining invalid lines."""
    lines = read_table(spark, data_dir, "partner_lines")
    return partners.load(
        lines, resolve_output_folder(spark, output, "partners"), strict
    )


def partner_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each partner file's schema and count the non-numeric values in each column."""
    return partners.infer_schemas(read_table(spark, data_dir, "partner_lines"))


def truncated_delivery_check(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Detect truncated lines and files in deliveries, and write the complete lines separately."""
    tables = {"raw": "upload_lines", "prepared": "partner_lines"}
    deliveries = {
        layout: read_table(spark, data_dir, name) for layout, name in tables.items()
    }
    return truncation.check_truncation(
        deliveries, resolve_output_folder(spark, output, "screened"), strict
    )


def observation_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write observations deduplicated by location and day, flagging conflicting versions."""
    days = deduplicate(read_table(spark, data_dir, "observations"))
    return write_table(days, resolve_output_folder(spark, output, "deduplicated"))


def upload_backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the daily table from uploaded files without overwriting existing rows."""
    daily = DailyTable(spark, resolve_output_folder(spark, output, "daily"))
    daily.load_archive(read_table(spark, data_dir, "observations"))
    lines = uploads.validate_lines(read_table(spark, data_dir, "upload_lines"))
    daily.backfill(uploads.good_lines(lines))
    return daily.read().drop("message_id", "sent_at")


def observation_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the feed's reports, corrections and retractions to the stored daily table."""
    daily = DailyTable(spark, resolve_output_folder(spark, output, "daily"))
    daily.load_archive(read_table(spark, data_dir, "observations"))
    daily.apply_backlog(read_table(spark, data_dir, "observation_feed"), batches)
    return daily.read().drop("origin", "sent_at")


def district_monthly_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store district-month statistics, then recompute only the months affected by the feed."""
    observations, locations = read_network(spark, data_dir)
    stats = DistrictMonths(
        spark, resolve_output_folder(spark, output, "district-months")
    )
    stats.load_archive(observations, locations)
    stats.refresh(locations, read_table(spark, data_dir, "observation_feed"))
    return stats.read()
