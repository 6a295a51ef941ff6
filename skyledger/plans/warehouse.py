"""Catalog tables: prepared weather for SQL users, and location-days for reuse across analyses."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.plans.prepare import read_and_prepare
from skyledger.schemas import PREPARED_FIELDS
from skyledger.sources.weather_files import read_observations
from skyledger.weather.observations import DAY_KEY, location_days


def load_warehouse(
    spark: SparkSession,
    observations_path: str,
    locations_path: str,
    table: str,
    *,
    input_format: str = "csv",
    table_path: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish prepared weather as a table, or reload only the partition for `year` if given."""
    weather = read_and_prepare(spark, observations_path, locations_path, input_format)
    if year is None:
        publish_table(weather, table, table_path)
    else:
        overwrite_year(weather, table, year)
    return spark.table(table)


def load_location_days(
    spark: SparkSession,
    observations_path: str,
    table: str,
    *,
    input_format: str = "csv",
    table_path: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish location-days as a table bucketed by location.

    Reading this table saves each per-location analysis two shuffles: one to deduplicate and one
    to group by location. Defaults to one bucket per shuffle partition.
    """
    buckets = buckets or settings.get_shuffle_partitions(spark)
    days = location_days(read_observations(spark, observations_path, input_format))
    writer = days.repartition(buckets, "location_id").write.bucketBy(
        buckets, "location_id"
    )
    _save_table(writer.sortBy(*DAY_KEY), table, table_path)
    return spark.table(table)


def publish_table(weather: DataFrame, table: str, path: str | None = None) -> None:
    """Create or replace the table at `path`, defaulting to the catalog's warehouse directory."""
    # Avoid repartitioning by year: with so few distinct years, it would limit write parallelism.
    _save_table(weather.select(*PREPARED_FIELDS).write.partitionBy("year"), table, path)


def overwrite_year(weather: DataFrame, table: str, year: int) -> None:
    """Overwrite one year's partition with its rows from `weather`, leaving the others untouched."""
    spark = weather.sparkSession
    year_df = weather.filter(F.col("year") == year).select(*spark.table(table).columns)
    if year_df.isEmpty():
        raise ValueError(
            f"The input has no rows for {year}; the stored year is left as it is"
        )
    # Dynamic overwrite replaces the partition only once it is fully written; static overwrite
    # deletes it first. Only a path-based write can set the mode without changing session config.
    sql_args = {"name": table}
    table_metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args=sql_args
    ).first()[0]
    writer = year_df.write.partitionBy("year").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(json.loads(table_metadata)["location"], mode="overwrite")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def list_stored_years(spark: SparkSession, table: str) -> list[int]:
    """Return the sorted partition years from the catalog, without scanning the table."""
    partitions = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": table}
    ).collect()
    return sorted(int(row.partition.removeprefix("year=")) for row in partitions)


def compute_monthly_summary(spark: SparkSession, table: str) -> DataFrame:
    """Compute reconciliation metrics per year and month for validating a load."""
    return spark.sql(
        """
        SELECT year, month,
               count(*) AS row_count,
               count(DISTINCT district) AS district_count,
               sum(precipitation_hours) AS total_precipitation,
               avg(temperature_2m_mean) AS mean_temperature
        FROM IDENTIFIER(:name)
        GROUP BY year, month
        """,
        args={"name": table},
    )


def _save_table(writer: DataFrameWriter, table: str, path: str | None) -> None:
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table, format="parquet", mode="overwrite")
