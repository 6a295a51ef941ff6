"""Ingest prepared-layout partner files, given as one row per line (file_id, line_no, line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.errors import RejectedInputError
from skyledger.functions.numbers import (
    all_blank_or_plain_decimal,
    finite,
    is_plain_decimal,
)
from skyledger.functions.text import split_csv_fields, is_well_quoted, unquote
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.schemas import MEASURES, PREPARED_FIELDS, get_field_positions
from skyledger.sources import files
from skyledger.sources.tables import write_table

_FIELD_POSITIONS = get_field_positions(PREPARED_FIELDS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed `fields` and a `verdict`: header, good or a rejection reason.

    Headers are detected by their first three fields, anywhere in the file, so a row whose district
    name starts with "district" is still treated as data.
    """
    year_month = F.concat_ws(",", _field("year"), _field("month"))
    verdict = (
        F.when(
            F.slice("fields", 1, 3) == F.lit(["district", "year", "month"]), "header"
        )
        .when(~is_well_quoted(F.col("line")), "bad_quoting")
        .when(F.size("written") != len(PREPARED_FIELDS), "wrong_field_count")
        .when(_field("district") == "", "no_district")
        .when(~year_month.rlike(r"\A[0-9]{1,9},[0-9]{1,9}\z"), "bad_year_or_month")
        .when(
            ~all_blank_or_plain_decimal([_field(name) for name in MEASURES]),
            "bad_number",
        )
        .otherwise("good")
    )
    fields = [
        unquote(F.get("written", position)) for position in _FIELD_POSITIONS.values()
    ]
    parsed = with_column_no_pushdown(lines, "written", split_csv_fields(F.col("line")))
    parsed = with_column_no_pushdown(parsed, "fields", F.array(*fields))
    return with_column_no_pushdown(parsed, "verdict", verdict)


def good_lines(validated: DataFrame) -> DataFrame:
    """Return valid lines as prepared weather rows. Duplicates are kept, as lines have no day."""
    return validated.filter(F.col("verdict") == "good").select(
        "file_id",
        "line_no",
        _field("district").alias("district"),
        *[_field(name).try_cast("int").alias(name) for name in ("year", "month")],
        *[finite(_field(name).try_cast("double")).alias(name) for name in MEASURES],
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return invalid non-header lines unchanged, with their rejection `reason`."""
    rejected = validated.filter(~F.col("verdict").isin("good", "header"))
    return rejected.select(
        "file_id", "line_no", "line", F.col("verdict").alias("reason")
    )


def load(lines: DataFrame, output_path: str, strict: bool = False) -> DataFrame:
    """Write valid lines to `accepted` and invalid lines to `quarantine`, overwriting both.

    With `strict`, an invalid line fails the load before anything is written. Returns the
    `accepted` table.
    """
    validated = validate_lines(lines)
    if strict:
        RejectedInputError.raise_if_any(
            get_rejected_lines(validated).drop("line"), "is malformed"
        )
    write_table(get_rejected_lines(validated), files.join(output_path, "quarantine"))
    return write_table(good_lines(validated), files.join(output_path, "accepted"))


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema, taking column names from line 1 and types from the other lines.

    `text_count` is the number of non-numeric values in a column. Empty fields are ignored.
    """

    def explode_fields(df: DataFrame, name: str) -> DataFrame:
        exploded = F.posexplode(split_csv_fields(F.col("line"))).alias("field_no", name)
        return df.select("file_id", exploded).withColumn(name, unquote(F.col(name)))

    is_header = F.col("line_no") == 1
    value = F.col("value")
    column_stats = (
        explode_fields(lines.filter(~is_header), "value")
        .filter(value != "")
        .groupBy("file_id", "field_no")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if(~is_plain_decimal(value)).alias("text_count"),
            F.bool_or(value.contains(".")).alias("has_point"),
        )
    )
    inferred_type = (
        F.when((F.col("text_count") > 0) | (F.col("value_count") == 0), "string")
        .when(F.col("has_point"), "double")
        .otherwise("integer")
    )
    return (
        explode_fields(lines.filter(is_header), "column_name")
        .join(column_stats, ["file_id", "field_no"], "left")
        .fillna(0, ["value_count", "text_count"])
        .withColumn("inferred_type", inferred_type)
        .select(
            "file_id",
            "field_no",
            "column_name",
            "inferred_type",
            "value_count",
            "text_count",
        )
    )


def _field(name: str) -> Column:
    return F.get("fields", _FIELD_POSITIONS[name])
