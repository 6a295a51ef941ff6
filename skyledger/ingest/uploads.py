"""Ingest uploaded raw observation files, given as one row per line (file_id, line_no, line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import real_date
from skyledger.functions.numbers import all_blank_or_plain_decimal, finite
from skyledger.functions.text import strip_carriage_return
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.operators.joins import lookup_join, salted_join
from skyledger.operators.numbering import with_row_index
from skyledger.schemas import MEASURES, OBSERVATION_FIELDS, get_field_positions
from skyledger.sources import files
from skyledger.sources.tables import write_table
from skyledger.sources.workspace import pin

# Rejection reasons, in the order that the validation checks run.
REJECTION_REASONS = ("short", "bad_id", "bad_date", "bad_number")

_FIELD_POSITIONS = get_field_positions(OBSERVATION_FIELDS)
_MIN_FIELDS = max(_FIELD_POSITIONS[name] for name in MEASURES) + 1
_CONTENT_KEYS = ["line_count", "digest_1", "digest_2"]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `fields`, `obs_date` and a `verdict`: header, good or one of `REJECTION_REASONS`.

    Line 1 is always treated as the header. Fields are not trimmed and quotes are literal text.
    """
    fields = F.split(strip_carriage_return(F.col("line")), ",", _MIN_FIELDS + 1)
    parsed = with_column_no_pushdown(lines, "fields", fields)
    parsed = with_column_no_pushdown(parsed, "obs_date", real_date(_field("date")))
    verdict = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.size("fields") < _MIN_FIELDS, "short")
        .when(_field("location_id") == "", "bad_id")
        .when(F.col("obs_date").isNull(), "bad_date")
        .when(
            ~all_blank_or_plain_decimal([_field(name) for name in MEASURES]),
            "bad_number",
        )
        .otherwise("good")
    )
    return with_column_no_pushdown(parsed, "verdict", verdict)


def good_lines(validated: DataFrame) -> DataFrame:
    """Return valid lines as typed rows. Duplicates and unknown location ids are kept."""
    return validated.filter(F.col("verdict") == "good").select(
        "file_id",
        "line_no",
        _field("location_id").alias("location_id"),
        "obs_date",
        *[finite(_field(name).try_cast("double")).alias(name) for name in MEASURES],
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return rejected lines unchanged, with the first failed check as their `reason`."""
    rejected = validated.filter(F.col("verdict").isin(*REJECTION_REASONS))
    return rejected.select(
        "file_id", "line_no", "line", F.col("verdict").alias("reason")
    )


def ingest(lines: DataFrame, output_path: str) -> DataFrame:
    """Write valid lines to `accepted` and invalid lines to `quarantine`, overwriting both.

    Returns the `accepted` table.
    """
    validated = validate_lines(lines)
    write_table(get_rejected_lines(validated), files.join(output_path, "quarantine"))
    return write_table(good_lines(validated), files.join(output_path, "accepted"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by verdict. For duplicates, `copy_of` is the first identical file.

    Content is compared by a 128-bit digest aggregated from per-line hashes, so no task has to
    hold an entire file.
    """
    verdict = F.col("verdict")
    conditions = {
        "data_lines": verdict != "header",
        **{f"{name}_lines": verdict == name for name in ("good", *REJECTION_REASONS)},
    }
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))
    file_stats = pin(
        validate_lines(lines)
        .groupBy("file_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            *_content_digest(F.col("line_no")),
            is_contiguous.alias("gapless"),
        )
    )
    gapped = file_stats.filter(~F.col("gapless"))
    if not gapped.isEmpty():
        rehashed = gapped.drop(*_CONTENT_KEYS).join(
            _renumbered_digests(lines, gapped), "file_id"
        )
        file_stats = pin(file_stats.filter("gapless").unionByName(rehashed))

    originals = file_stats.groupBy(*_CONTENT_KEYS).agg(
        F.min("file_id").alias("original")
    )
    copy_of = F.nullif(F.col("original"), F.col("file_id")).alias("copy_of")
    matched = salted_join(file_stats, originals, _CONTENT_KEYS, "file_id")
    return matched.select("file_id", *conditions, copy_of)


def _field(name: str) -> Column:
    return F.get("fields", _FIELD_POSITIONS[name])


def _content_digest(position: Column) -> list[Column]:
    """Return aggregates that fingerprint a file by the content and position of its lines."""
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), position, "line")) for seed in (1, 2)]
    return [
        column.alias(name)
        for column, name in zip([F.count("*"), *digests], _CONTENT_KEYS)
    ]


def _renumbered_digests(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Compute digests for files with gaps in `line_no`, renumbering lines consecutively from 1."""
    subset = lookup_join(
        lines, file_stats.select("file_id"), ["file_id"], "line_no", "left_semi"
    )
    numbered = with_row_index(
        subset.select("file_id", "line_no", "line"), ["file_id", "line_no"]
    )
    offsets = numbered.groupBy("file_id").agg(F.min("position").alias("start"))
    joined = lookup_join(numbered, offsets, ["file_id"], "line_no")
    return joined.groupBy("file_id").agg(
        *_content_digest(F.col("position") - F.col("start") + 1)
    )
