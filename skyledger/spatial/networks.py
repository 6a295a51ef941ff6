"""Cluster locations and days of prolonged rain into connected components by proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES
from skyledger.operators.chains import cluster_by_distance
from skyledger.operators.joins import lookup_join
from skyledger.weather.locations import get_valid_locations
from skyledger.weather.observations import select_complete_readings


def location_clusters(locations: DataFrame, link_km: float = 20) -> DataFrame:
    """Cluster sites connected by links of at most `link_km`, labelling each by its lowest ID."""
    members = cluster_by_distance(
        get_valid_locations(locations).select("location_id", *AXES),
        link_km,
        "location_id",
    )
    clusters = members.groupBy("chain").agg(
        F.min("location_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    labelled_sites = lookup_join(members, clusters, ["chain"], "location_id")
    return labelled_sites.select("location_id", "cluster_id", "cluster_size")


def find_rain_systems(
    days: DataFrame, locations: DataFrame, min_hours: float = 12, link_km: float = 50
) -> DataFrame:
    """Return one summary row per rain system.

    A system is a connected component of location-days with at least `min_hours` of rain. Two
    location-days are linked if they are within `link_km` and at most one day apart.
    """
    rain_days = (
        select_complete_readings(days, "precipitation_hours")
        .filter(F.col("precipitation_hours") >= min_hours)
        .join(
            get_valid_locations(locations).select("location_id", *AXES), "location_id"
        )
    )
    location_stats = (
        cluster_by_distance(rain_days, link_km, "location_id", day="obs_date")
        .groupBy("chain", "location_id")
        .agg(
            F.min("obs_date").alias("arrived"),
            F.max("obs_date").alias("left"),
            F.count("*").alias("days"),
            F.sum("precipitation_hours").alias("hours"),
        )
    )
    systems = location_stats.groupBy("chain").agg(
        F.min("arrived").alias("start_date"),
        F.min(F.struct("arrived", "location_id"))["location_id"].alias(
            "first_location"
        ),
        F.max("left").alias("end_date"),
        F.sum("days").alias("location_days"),
        F.count("*").alias("location_count"),
        F.sum("hours").alias("total_precipitation"),
    )
    return systems.drop("chain")
