"""Detect lines and files that were truncated in transfer, before they reach a report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.errors import RejectedInputError
from skyledger.functions.text import count_fields
from skyledger.operators.joins import lookup_join
from skyledger.operators.numbering import is_first_in_partition
from skyledger.schemas import (
    MEASURES,
    OBSERVATION_FIELDS,
    PREPARED_FIELDS,
    get_field_positions,
)
from skyledger.sources import files
from skyledger.sources.deliveries import collect_lines
from skyledger.sources.tables import write_table
from skyledger.sources.workspace import resolve_output_folder, pin

# Minimum number of fields per line for each layout. Raw files do not support quoting.
MIN_FIELDS = {
    "raw": 1 + max(get_field_positions(OBSERVATION_FIELDS)[name] for name in MEASURES),
    "prepared": len(PREPARED_FIELDS),
}

_FILE_KEYS = ["layout", "file_id"]
_CONTENT_KEYS = ["layout", "place", "digest_1", "digest_2"]


def screen_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    layout: str = "raw",
    strict: bool = False,
) -> DataFrame:
    """Copy the complete lines of raw or prepared CSV files and quarantine the truncated ones.

    See `check_truncation` for the output. Files are numbered from 1 by modification time.
    """
    lines = collect_lines(
        spark, input_path, resolve_output_folder(spark, None, "delivered-lines")
    )
    return check_truncation({layout: lines}, output_path, strict)


def check_truncation(
    deliveries: Mapping[str, DataFrame], output_path: str, strict: bool = False
) -> DataFrame:
    """Split each layout's lines into complete and truncated lines, and return the findings.

    Complete lines are written unchanged to one folder of text files per layout, as input for
    preparation or reports. Truncated lines go to the `quarantine` table or, with `strict`, fail
    the job before anything is written. `findings` has a `short_line` row for each truncated line,
    and a `short_file` row for the last line of any file of two or more lines that is an exact
    prefix of a longer file (`fuller_file_id`). Fails if the output folder is not empty.
    """
    if not set(deliveries) <= set(MIN_FIELDS):
        raise ValueError(f"A layout must be one of {tuple(MIN_FIELDS)}")
    if files.list_dir(next(iter(deliveries.values())).sparkSession, output_path):
        raise FileExistsError(f"The output folder is not empty: {output_path}")
    lines = reduce(
        DataFrame.union,
        [_with_field_counts(df, name) for name, df in deliveries.items()],
    )
    truncated = lines.filter("is_short").drop("is_short")
    if strict:
        RejectedInputError.raise_if_any(truncated, "was cut off")
    truncated = write_table(truncated, files.join(output_path, "quarantine"))
    for layout in deliveries:
        complete = lines.filter((F.col("layout") == layout) & ~F.col("is_short"))
        _write_lines(complete, layout, files.join(output_path, layout))
    findings = truncated.withColumn("finding", F.lit("short_line")).unionByName(
        _find_truncated_files(lines).withColumn("finding", F.lit("short_file")),
        allowMissingColumns=True,
    )
    findings = findings.select(
        *_FILE_KEYS, "line_no", "finding", "field_count", "fuller_file_id"
    )
    return write_table(findings, files.join(output_path, "findings"))


def _with_field_counts(lines: DataFrame, layout: str) -> DataFrame:
    line, is_raw = F.col("line"), layout == "raw"
    field_count = F.size(F.split(line, ",")) if is_raw else count_fields(line)
    is_header = F.lit(is_raw) & (F.col("line_no") == 1)
    return (
        lines.select(
            F.lit(layout).alias("layout"), "file_id", "file_name", "line_no", line
        )
        .withColumn("field_count", field_count)
        .withColumn(
            "is_short", (F.col("field_count") < MIN_FIELDS[layout]) & ~is_header
        )
    )


def _write_lines(lines: DataFrame, layout: str, path: str) -> None:
    # Preparation skips line 1 of each raw file, so add a header to part files that start mid-file.
    needs_header = F.lit(layout == "raw") & F.col("opens") & (F.col("line_no") != 1)
    header = F.when(needs_header, ",".join(OBSERVATION_FIELDS))
    ordered = lines.orderBy("file_id", "line_no").withColumn(
        "opens", is_first_in_partition()
    )
    ordered.select(F.concat_ws("\n", header, "line")).write.text(path)


def _find_truncated_files(lines: DataFrame) -> DataFrame:
    """Return the last line of each file that is a prefix of a longer file, by 128-bit digest."""
    hashes = {f"digest_{seed}": F.xxhash64(F.lit(seed), "line") for seed in (1, 2)}
    hashed = pin(
        lines.withColumns(hashes).select(*_FILE_KEYS, "line_no", "field_count", *hashes)
    )
    numbered = pin(_with_running_totals(hashed, place=F.lit(1)))
    positional_hashes = {
        name: F.xxhash64("place", name).cast("decimal(20)") for name in hashes
    }
    prefix_digests = pin(_with_running_totals(numbered, **positional_hashes))
    non_final = prefix_digests.filter(~F.col("is_last"))
    longer_files = non_final.groupBy(*_CONTENT_KEYS).agg(
        F.min("file_id").alias("fuller_file_id")
    )
    last_lines = prefix_digests.filter(F.col("is_last") & (F.col("place") > 1))
    return lookup_join(last_lines, longer_files, _CONTENT_KEYS, "file_id")


def _with_running_totals(lines: DataFrame, **exprs: Column) -> DataFrame:
    """Add per-file running totals and an `is_last` flag. Large files are summed in chunks."""
    chunk_id = F.floor(
        F.col("line_no") / settings.get_rows_per_task(lines.sparkSession)
    )
    lines = lines.withColumns({**exprs, "stretch": chunk_id})
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("stretch")
    chunk_window = Window.partitionBy(*_FILE_KEYS, "stretch").orderBy("line_no")
    totals = lines.groupBy(*_FILE_KEYS, "stretch").agg(
        *[F.sum(name).alias(name) for name in exprs]
    )
    offsets = totals.select(
        *_FILE_KEYS,
        "stretch",
        F.lead("stretch").over(file_window).isNull().alias("ends_file"),
        *[
            (F.sum(name).over(file_window) - F.col(name)).alias(f"earlier_{name}")
            for name in exprs
        ],
    )
    running = {
        name: F.sum(name).over(chunk_window) + F.col(f"earlier_{name}")
        for name in exprs
    }
    is_last = F.col("ends_file") & F.lead("line_no").over(chunk_window).isNull()
    summed = lines.join(offsets, [*_FILE_KEYS, "stretch"]).withColumns(
        {**running, "is_last": is_last}
    )
    return summed.drop(*offsets.drop(*_FILE_KEYS).columns)
