"""Read and write raw observations, locations and prepared weather as CSV or Parquet.

CSV is the exchange format between offices. Parquet is preferred for processing within Spark.
Every reader returns `row_no`, a unique key that sorts rows in file order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.columns import nullify_non_finite
from skyledger.schemas import (
    LOCATION_FIELDS,
    MEASURES,
    OBSERVATION_FIELDS,
    PREPARED_FIELDS,
    TABLE_FIELDS,
    to_ddl,
    get_field_positions,
)
from skyledger.sources import csv_files
from skyledger.sources.csv_files import TRUNCATED_LINE_COLUMN

FORMATS = ("csv", "parquet")


def read_observations(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    positions: Mapping[str, int] | None = None,
    multiline: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """Read raw observations.

    `positions` maps column names to CSV field indexes for files with a non-standard layout.
    A CSV line truncated before the last measure fails the job. With `as_text`, fields are left
    unparsed and truncated lines are flagged in `TRUNCATED_LINE_COLUMN` instead.
    """
    if _is_parquet(file_format):
        df = spark.read.schema(to_ddl(TABLE_FIELDS["observations"])).parquet(path)
        return _with_null_truncation_marker(df) if as_text else df
    positions = positions or get_field_positions(OBSERVATION_FIELDS)
    min_fields = 1 + max(
        positions.get(name, 0) for name in ("location_id", "date", *MEASURES)
    )
    records = csv_files.read_text_by_position(
        spark, path, positions, multiline=multiline, min_fields=min_fields
    )
    return (
        records
        if as_text
        else csv_files.cast_columns(
            fail_on_truncated_lines(records), OBSERVATION_FIELDS
        )
    )


def fail_on_truncated_lines(records: DataFrame, *context_columns: str) -> DataFrame:
    """Fail the job on any truncated line, reporting `context_columns`; drop the marker column."""
    message = F.concat_ws(
        " ", F.lit("A line was cut off:"), *context_columns, TRUNCATED_LINE_COLUMN
    )
    is_complete = F.when(F.col(TRUNCATED_LINE_COLUMN).isNull(), True).otherwise(
        F.raise_error(message)
    )
    return records.filter(is_complete).drop(TRUNCATED_LINE_COLUMN)


def read_locations(
    spark: SparkSession, path: str, file_format: str = "csv", multiline: bool = False
) -> DataFrame:
    """Read the locations file. IDs are kept as strings, so `01` and `1` remain distinct."""
    if _is_parquet(file_format):
        return spark.read.schema(to_ddl(TABLE_FIELDS["locations"])).parquet(path)
    return csv_files.read_by_position(spark, path, LOCATION_FIELDS, multiline=multiline)


def read_prepared(
    spark: SparkSession, path: str, file_format: str = "csv", by_name: bool = False
) -> DataFrame:
    """Return the valid records from `read_prepared_records`, parsed to their declared types."""
    return parse_valid_records(read_prepared_records(spark, path, file_format, by_name))


def read_prepared_records(
    spark: SparkSession, path: str, file_format: str = "csv", by_name: bool = False
) -> DataFrame:
    """Read prepared weather unparsed, adding a `fault` column: short_line, no_key or null.

    CSV columns are read by position. With `by_name` they may be in any order, provided all files
    share the same header. Header lines are skipped wherever they appear.
    """
    if _is_parquet(file_format):
        df = _with_null_truncation_marker(spark.read.parquet(path))
        return df.withColumn("fault", _rejection_reason(df))
    reader = csv_files.make_csv_reader(spark, path)
    columns = list(PREPARED_FIELDS)
    if by_name:
        reader = reader.options(header=True, enforceSchema=False)
        columns = reader.load(path).columns
    records = csv_files.read_records(reader, path, columns, min_fields=len(columns))
    # Detect header rows by the month column, since real district names may begin with "district".
    records = records.filter(~F.col("month").eqNullSafe("month"))
    return records.withColumn("fault", _rejection_reason(records))


def parse_valid_records(records: DataFrame) -> DataFrame:
    """Parse the records whose `fault` is null."""
    is_valid = F.col("fault").isNull() & ~F.col("month").cast("string").eqNullSafe(
        "month"
    )
    # Also null out invalid records, in case a downstream filter runs before the one that drops them.
    string_columns = [
        name
        for name, dtype in records.dtypes
        if name in PREPARED_FIELDS and dtype == "string"
    ]
    masked_columns = {
        name: F.when(is_valid, F.col(name))
        for name in string_columns
        if name != "district"
    }
    valid_df = records.filter(F.col("fault").isNull()).withColumns(masked_columns)
    output_columns = [
        name
        for name in ("row_no", *PREPARED_FIELDS, "obs_date")
        if name in records.columns
    ]
    return parse_weather(valid_df.select(*output_columns))


def select_invalid_records(records: DataFrame) -> DataFrame:
    """Return the invalid records as (fault, line)."""
    fields = F.struct(*[name for name in PREPARED_FIELDS if name in records.columns])
    line = F.coalesce(TRUNCATED_LINE_COLUMN, F.to_csv(fields, {"escape": '"'})).alias(
        "line"
    )
    return records.filter(F.col("fault").isNotNull()).select("fault", line)


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header and infer its schema, for ad hoc exploration.

    Inference costs a full extra pass, and one non-numeric value turns a column into strings.
    """
    return csv_files.make_csv_reader(spark, path).load(
        path, header=True, inferSchema=True
    )


def parse_weather(df: DataFrame) -> DataFrame:
    """Parse prepared columns that are still strings. Blank and non-finite values become null."""
    return nullify_non_finite(csv_files.cast_columns(df, PREPARED_FIELDS))


def write_prepared(
    weather: DataFrame, path: str, file_format: str = "csv", keep_order: bool = True
) -> None:
    """Write prepared weather, overwriting any existing output.

    Parquet keeps `row_no` and `obs_date` as columns. CSV has only the ten exchange columns, so it
    must be sorted to preserve the row order that positional weeks depend on.
    """
    if _is_parquet(file_format):
        weather.write.parquet(path, mode="overwrite")
        return
    if keep_order:
        weather = csv_files.sort_for_write(weather, "row_no")
    csv_files.write_csv(weather.select(*PREPARED_FIELDS), path)


def write_raw(df: DataFrame, path: str, keep_order: bool = True) -> None:
    """Export the observations or locations table as CSV, overwriting any existing output."""
    if keep_order:
        df = csv_files.sort_for_write(df, "row_no")
    csv_files.write_csv(df.drop("row_no"), path)


def _with_null_truncation_marker(df: DataFrame) -> DataFrame:
    return df.withColumn(TRUNCATED_LINE_COLUMN, F.lit(None).cast("string"))


def _rejection_reason(records: DataFrame) -> Column:
    reason = F.when(F.col(TRUNCATED_LINE_COLUMN).isNotNull(), "short_line")
    for name in ("district", "year", "month"):
        reason = (
            reason.when(F.col(name).isNull(), "no_key")
            if name in records.columns
            else reason
        )
    return reason


def _is_parquet(file_format: str) -> bool:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    return file_format == "parquet"
