"""Data quality reports, computed from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.quality import (
    continuity,
    metadata,
    profile,
    repair,
    timeliness,
    validation,
)
from skyledger.sources.tables import (
    read_location_days,
    read_network,
    read_table,
    write_table,
)
from skyledger.sources.workspace import resolve_output_folder
from skyledger.weather.locations import summarise_location_history


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate locations to the current row per id, with the previous name if it changed."""
    return summarise_location_history(read_table(spark, data_dir, "locations"))


def location_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the location join for observations with no district and locations with no data."""
    return validation.audit_location_matches(*read_network(spark, data_dir))


def observation_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean and quarantined observations separately and return one row per rule violation."""
    output = resolve_output_folder(spark, output, "validated")
    _, quarantined_df = validation.split_observations(
        *read_network(spark, data_dir), output
    )
    return quarantined_df.select(
        "row_no", F.explode("broken_rules").alias("rule"), "location_id"
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per district: null count, min, max, mean, exact median and stddev."""
    return profile.profile_measures(*read_network(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each location's daily time series."""
    return continuity.reporting_gaps(read_location_days(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per location and month; the reports treat partial months as complete."""
    return continuity.monthly_completeness(read_location_days(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report the same value for five or more consecutive days."""
    return continuity.stuck_runs(read_location_days(spark, data_dir))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperatures across gaps of up to seven days."""
    return continuity.fill_temperature_gaps(read_location_days(spark, data_dir))


def observation_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the observations with ids, dates and units repaired, and return the change log."""
    repaired_df = repair.repair_observations(*read_network(spark, data_dir))
    return repair.build_repair_log(
        write_table(repaired_df, resolve_output_folder(spark, output, "repaired"))
    )


def location_metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List name, coordinate and UTC offset errors that make other jobs drop or split locations."""
    return metadata.find_metadata_problems(read_table(spark, data_dir, "locations"))


def reporting_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after the end of the local day each district's reports are sent."""
    feed, locations = (
        read_table(spark, data_dir, n) for n in ("observation_feed", "locations")
    )
    return timeliness.reporting_timeliness(feed, locations)
