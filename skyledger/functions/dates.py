"""Column expressions for parsing `M/D/YYYY` date strings and deriving calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_YEAR_MONTH_PATTERN = r"\A[0-9]{1,9}/[^/]*/[0-9]{1,9}(?:/|\z)"


def real_date(text: Column) -> Column:
    """Parse an `M/D/YYYY` string, returning null for other formats and invalid dates like 2/30."""
    year = F.substring_index(text, "/", -1)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    # Casting an ISO string costs about half as much as parsing with a date pattern.
    parsed_date = F.concat_ws("-", year, month_and_day).try_cast("date")
    return F.when(text.rlike(_FULL_DATE_PATTERN), parsed_date)


def has_year_month(text: Column) -> Column:
    """Return whether a date string has numeric month and year fields. Never null."""
    return F.coalesce(text.rlike(_YEAR_MONTH_PATTERN), F.lit(False))


def year_month(text: Column) -> Column:
    """Extract a (year, month) struct from a date string; null unless both fields are numeric.

    Monthly reports use these without validation: the day is ignored and month 25 is accepted.
    """
    year = F.substring_index(F.substring_index(text, "/", 3), "/", -1).try_cast("int")
    month = F.substring_index(text, "/", 1).try_cast("int")
    return F.when(
        has_year_month(text), F.struct(year.alias("year"), month.alias("month"))
    )


def week_of_month(day: Column | str) -> Column:
    """Return the week of the month: 1 for days 1 to 7, 2 for days 8 to 14, and so on up to 5."""
    return F.ceil(F.dayofmonth(day) / 7)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def day_bit(day: Column | str) -> Column:
    """Encode the day of the month as a bitmask, so sets of days can be merged with `bit_or`."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)


def month_index() -> Column:
    """Combine the `year` and `month` columns into an index where consecutive months differ by 1."""
    return F.col("year") * 12 + F.col("month") - 1


def split_month_index(index: Column) -> list[Column]:
    """Convert a `month_index` value back to `year` and `month` columns."""
    return [
        F.floor(index / 12).cast("int").alias("year"),
        (index % 12 + 1).alias("month"),
    ]
