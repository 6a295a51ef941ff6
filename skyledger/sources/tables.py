"""Table readers and writers. Each input table is a `<name>.parquet` file or folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_FIELDS, to_ddl
from skyledger.sources import files
from skyledger.weather.observations import location_days

DEFAULT_BATCH_BYTES = 8 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_FIELDS[name])).parquet(
        table_path(data_dir, name)
    )


def read_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the observations and locations tables."""
    return read_table(spark, data_dir, "observations"), read_table(
        spark, data_dir, "locations"
    )


def read_location_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations as one row per location and day."""
    return location_days(read_table(spark, data_dir, "observations"))


def read_daily_network(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the location-days and the locations table."""
    return read_location_days(spark, data_dir), read_table(spark, data_dir, "locations")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches of about `batch_bytes`, with at least one file each.
    """
    if not files.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"There is no table at {table_path(data_dir, name)}")
    # The file source rejects a path to a single file but accepts a glob that matches it.
    pattern = files.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(to_ddl(TABLE_FIELDS[name]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return a DataFrame over the written files."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_records(
    spark: SparkSession, records: list[dict], schema: pa.Schema, path: str
) -> None:
    """Write a small list of records, such as model parameters, as a single-file table."""
    write_table(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(1), path
    )
