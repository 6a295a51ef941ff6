"""Helpers for building small input tables from partially specified rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_FIELDS
from skyledger.weather.observations import location_days

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. Omitted columns are null; `row_no` defaults to 1, 2, 3, ..."""
    schema = pa.schema(
        {column: _TYPES[dtype] for column, dtype in TABLE_FIELDS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [{"row_no": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build an input table with `table` and convert it to a DataFrame."""
    return spark.createDataFrame(table(table_name, rows))


def days(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with one row per location and day from observation rows."""
    return location_days(create_dataframe(spark, "observations", rows))


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_FIELDS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_stream_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table used as a streaming source."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(table_name, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def written(day: date) -> str:
    """Format a date as M/D/YYYY, the format used in raw observations."""
    return f"{day.month}/{day.day}/{day.year:04d}"


def daily(location_id: str, start: date, **series: list) -> list[dict]:
    """Build observations for consecutive days from one list of values per column."""
    return [
        dict(
            zip(series, values),
            location_id=location_id,
            date=written(start + timedelta(offset)),
        )
        for offset, values in enumerate(zip(*series.values(), strict=True))
    ]


def message(
    message_id: int,
    offset_hours: float,
    kind: str,
    date_str: str,
    location_id="a",
    **values,
) -> dict:
    """Build a feed message sent `offset_hours` after 00:00 UTC on Monday, 2 July 2018."""
    sent_at = datetime(2018, 7, 2, tzinfo=UTC) + timedelta(hours=offset_hours)
    keys = {"message_id": message_id, "sent_at": sent_at, "location_id": location_id}
    return {**keys, "kind": kind, "date": date_str, **values}
