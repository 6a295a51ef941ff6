"""Number formats for reports, and the fields of delivered lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep Java's matcher from recursing on very long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'


def ordinal(number: Column) -> Column:
    """A month number as `1st`, `2nd` or `3rd`; every other number ends in `th`."""
    suffix = F.when(number == 1, "st").when(number == 2, "nd").when(number == 3, "rd")
    return F.concat(number.cast("string"), suffix.otherwise("th"))


def two_decimals(value: Column) -> Column:
    """A number with exactly two decimals and no thousands separator. Null stays null."""
    return F.when(value.isNotNull(), F.format_string("%.2f", value))


def strip_carriage_return(line: Column) -> Column:
    """A line without the one carriage return that Windows files leave at its end."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_well_quoted(line: Column) -> Column:
    """Whether every double quote in a CSV record encloses a field or is doubled inside one."""
    return ~line.contains('"') | line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_csv_fields(line: Column) -> Column:
    """The fields of one CSV record of any width, as they were written. See `unquote`."""
    field_and_comma = F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    with_quotes = F.regexp_extract_all(F.concat(line, F.lit(",")), field_and_comma)
    return F.when(line.contains('"'), with_quotes).otherwise(F.split(line, ","))


def count_fields(line: Column) -> Column:
    """The fields of a CSV record. A comma after an odd number of quotes parts none."""
    bare = F.regexp_replace(line, r'"[^"]*+(?:"|\z)', "")
    return F.size(F.split(F.when(line.contains('"'), bare).otherwise(line), ","))


def unquote(field: Column) -> Column:
    """A CSV field's text. One whose quoting is broken is kept as it was written.

    Apply this to single fields; mapping it over an array would leave generated code.
    """
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, inner).otherwise(field)
