"""CSV I/O in the dialect shared by all jobs: comma-delimited, doubled quotes and no trimming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.functions.numbers import parse_or_fail
from skyledger.functions.text import count_fields
from skyledger.operators.counting import observe_count
from skyledger.schemas import to_ddl, get_field_positions
from skyledger.sources import files

# Holds the raw text of a record with too few fields; null for all other records.
TRUNCATED_LINE_COLUMN = "_cut_line"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sentinel `nullValue` that distinguishes blank fields from quoted empty strings. It starts with
# a Unicode noncharacter, which is reserved for internal use and never appears in valid data.
_BLANK_SENTINEL = "\uffffblank"

# Marker file written when values contain line breaks. Multiline CSV files are not splittable, so
# readers enable multiline mode only when required.
_LINE_BREAK_MARKER = "_LINE_BREAKS"

# Limit each file to about one task's input, so even non-splittable output is read in parallel.
_RECORDS_PER_FILE = 1_000_000

# Spark pads part numbers to five digits, so part files beyond this limit would not sort by name.
_MAX_ORDERED_PARTS = 100_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, so that all values round-trip unchanged."""
    text = F.concat_ws("", *[name for name, dtype in df.dtypes if dtype == "string"])
    df, get_multiline_count = observe_count(
        df, text.contains("\n") | text.contains("\r")
    )
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    )
    # Defer the success marker so the output never looks complete without its line break marker.
    writer.option(files.MARK_SUCCESS_KEY, False).csv(
        path, mode="overwrite", header=True
    )
    if get_multiline_count():
        files.touch(df.sparkSession, files.join(path, _LINE_BREAK_MARKER))
    files.touch(df.sparkSession, files.join(path, files.SUCCESS_MARKER))


def sort_for_write(df: DataFrame, sort_key: str) -> DataFrame:
    """Sort rows so that reading the written part files in name order preserves the sort order."""
    if settings.get_shuffle_partitions(df.sparkSession) <= _MAX_ORDERED_PARTS:
        return df.orderBy(sort_key)
    return df.repartitionByRange(_MAX_ORDERED_PARTS, sort_key).sortWithinPartitions(
        sort_key
    )


def write_csv_and_reopen(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with headers, overwriting existing output, and read it back."""
    write_csv(df, path)
    return read_by_position(df.sparkSession, path, dict(df.dtypes)).drop("row_no")


def make_csv_reader(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrameReader:
    """Build a CSV reader for `path`. Set `multiline` for external files with quoted line breaks."""
    reader = spark.read.format("csv").options(
        **_CSV_OPTIONS, nullValue=_BLANK_SENTINEL, multiLine=multiline
    )
    if files.exists(spark, files.join(path, _LINE_BREAK_MARKER)):
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader


def read_text_by_position(
    spark: SparkSession,
    path: str,
    positions: Mapping[str, int],
    header: bool = True,
    multiline: bool = False,
    min_fields: int = 0,
) -> DataFrame:
    """Read all fields up to the highest index in `positions` using `read_records`.

    Header names and any extra trailing fields are ignored.
    """
    names_by_position = {position: name for name, position in positions.items()}
    columns = [
        names_by_position.get(position, f"_c{position}")
        for position in range(max(names_by_position) + 1)
    ]
    reader = make_csv_reader(spark, path, multiline).option("header", header)
    return read_records(reader, path, columns, min_fields)


def read_records(
    reader: DataFrameReader, path: str, columns: Sequence[str], min_fields: int = 0
) -> DataFrame:
    """Read the given columns as strings and add `row_no`. Missing fields are null.

    With `min_fields`, `TRUNCATED_LINE_COLUMN` distinguishes truncated records from those ending in
    blank fields. This disables column pruning, so it is slower when only a few columns are used.
    """
    fields = dict.fromkeys(columns, "string")
    if not min_fields:
        return reader.load(path, schema=to_ddl(fields)).select(
            file_order_key().alias("row_no"), "*"
        )
    reader = reader.options(
        columnPruning=False, columnNameOfCorruptRecord=TRUNCATED_LINE_COLUMN
    )
    raw_df = reader.load(
        path, schema=to_ddl(fields | {TRUNCATED_LINE_COLUMN: "string"})
    )
    # Spark populates the corrupt record column whenever the field count differs from the schema's.
    raw_line = F.col(TRUNCATED_LINE_COLUMN)
    is_truncated = F.col(f"`{columns[min_fields - 1]}`").isNull() & (
        count_fields(raw_line) < min_fields
    )
    truncated_line = F.when(is_truncated, F.btrim(raw_line, F.lit("\r\n")))
    return raw_df.select(file_order_key().alias("row_no"), "*").withColumn(
        TRUNCATED_LINE_COLUMN, truncated_line
    )


def read_by_position(
    spark: SparkSession, path: str, fields: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read CSV files with headers, apply the `fields` schema by position, and add `row_no`."""
    raw_df = read_text_by_position(
        spark, path, get_field_positions(fields), multiline=multiline
    )
    return cast_columns(raw_df, fields)


def cast_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types declared in `fields`.

    An unparseable number fails the job, but only if its column is used.
    """
    return df.withColumns(
        {
            name: parse_or_fail(F.col(name), fields[name], name)
            for name, dtype in df.dtypes
            if dtype == "string" and fields.get(name, dtype) != dtype
        }
    )


def file_order_key() -> Column:
    """Return a unique key that sorts rows by file path, then line, regardless of input splits."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("record"),
    )
