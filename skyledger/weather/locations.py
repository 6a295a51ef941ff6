"""Deduplicate the location file to the latest row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo


def current_locations(locations: DataFrame, *columns: str) -> DataFrame:
    """Return each id with the given columns from its latest row, even if they are null.

    Ids are compared as exact strings, so `7`, `07` and `7 ` are three different locations.
    """
    agg_exprs = [F.max_by(name, "row_no").alias(name) for name in columns]
    return (
        locations.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(*agg_exprs)
    )


def districts(locations: DataFrame) -> DataFrame:
    """Return (location_id, district) for every id whose latest row has a non-null `city_name`."""
    named_df = current_locations(locations, "city_name").filter(
        F.col("city_name").isNotNull()
    )
    return named_df.withColumnRenamed("city_name", "district")


def get_valid_locations(locations: DataFrame) -> DataFrame:
    """Return current locations with valid coordinates.

    The result includes the elevation and the unit vector components `x`, `y` and `z`.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        current_locations(locations, "latitude", "longitude", "elevation")
        .filter(latitude.between(-90, 90) & longitude.between(-180, 180))
        .withColumns(dict(zip(geo.AXES, geo.unit_vector(latitude, longitude))))
    )


def summarise_location_history(locations: DataFrame) -> DataFrame:
    """Return each id's current name and position, number of listings and previous name."""
    listing = F.struct("row_no", "city_name", "latitude", "longitude", "elevation")
    name_history = (
        locations.filter(F.col("location_id").isNotNull())
        .groupBy("location_id", "city_name")
        .agg(F.max(listing).alias("last"), F.count("*").alias("listings"))
    )
    current_df = name_history.groupBy("location_id").agg(
        F.max("last").alias("last"), F.sum("listings").alias("listings")
    )
    # The previous name is one of an id's two latest names. Spark also applies this window limit
    # before the shuffle, so an id with many names does not cause skew.
    recency_rank = F.row_number().over(
        Window.partitionBy("location_id").orderBy(F.desc("last.row_no"))
    )
    latest_names = (
        name_history.filter(F.col("city_name").isNotNull())
        .withColumn("recency", recency_rank)
        .filter(F.col("recency") <= 2)
        .groupBy("location_id")
        .agg(
            F.min_by("city_name", "recency").alias("latest"),
            F.max(F.when(F.col("recency") == 2, F.col("city_name"))).alias(
                "second_latest"
            ),
        )
    )
    previous_name = F.when(F.col("last.city_name").isNull(), F.col("latest"))
    return current_df.join(latest_names, "location_id", "left").select(
        "location_id",
        "last.city_name",
        "last.latitude",
        "last.longitude",
        "last.elevation",
        "listings",
        previous_name.otherwise(F.col("second_latest")).alias("previous_name"),
    )
