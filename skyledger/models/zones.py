"""K-means clustering of locations into climate zones."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.sources import files
from skyledger.sources.tables import write_records, write_table
from skyledger.sources.workspace import pin
from skyledger.weather.observations import select_complete_readings

# Maps each profile column to the daily measure it averages.
PROFILE_FEATURES = {
    "mean_temperature": "temperature_2m_mean",
    "mean_precipitation_hours": "precipitation_hours",
    "mean_radiation": "shortwave_radiation",
}

_CENTROIDS_SCHEMA = pa.schema(
    {"zone": pa.int32(), **dict.fromkeys(PROFILE_FEATURES, pa.float64())}
)
_MAX_INITIALISATIONS = 20

# Means of identical readings differ by floating-point error depending on the row count. Scaling
# would amplify that noise, so profiles are rounded to ten significant digits first.
_ROUNDING_FORMAT = "%.9e"


def compute_climate_profiles(
    location_days: DataFrame, min_days: int = 300
) -> DataFrame:
    """Average temperature, rain hours and radiation per location, over days that have all three."""
    means = [F.avg(measure).alias(name) for name, measure in PROFILE_FEATURES.items()]
    return (
        select_complete_readings(location_days, *PROFILE_FEATURES.values())
        .groupBy("location_id")
        .agg(*means, F.count("*").alias("days"))
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def train(
    profiles: DataFrame, model_path: str, n_zones: int = 4, starts: int = 2
) -> None:
    """Cluster standardised profiles with k-means, and save `scaling` and `centres` as tables.

    The best of `starts` seeded initialisations is kept. Zones are numbered by ascending centroid
    temperature. There are fewer than `n_zones` only if there are fewer distinct profiles.
    """

    def has_variance(name: str) -> Column:
        return F.min(_round_significant(name)) < F.max(_round_significant(name))

    moments = [
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(_round_significant(name)).alias("mean"),
            F.when(has_variance(name), F.stddev_pop(_round_significant(name))).alias(
                "spread"
            ),
        )
        for name in PROFILE_FEATURES
    ]
    scaling = profiles.agg(F.array(*moments).alias("features")).select(
        F.inline("features")
    )
    scaling = write_table(scaling, files.join(model_path, "scaling"))
    # Deduplicate identical profiles into one point weighted by their count.
    points = pin(
        profiles.groupBy(F.array(_standardise_features(scaling)).alias("point")).count()
    )
    n_clusters = min(n_zones, points.count())
    centroids = (
        _find_best_centroids(points, n_clusters, starts)
        if n_clusters > 1
        else [[0.0] * len(PROFILE_FEATURES)]
    )
    records = [
        dict(zip(_CENTROIDS_SCHEMA.names, [zone, *centroid]))
        for zone, centroid in enumerate(centroids, 1)
    ]
    write_records(
        profiles.sparkSession,
        records,
        _CENTROIDS_SCHEMA,
        files.join(model_path, "centres"),
    )


def assign(profiles: DataFrame, model_path: str) -> DataFrame:
    """Assign each profile the `zone` of its nearest saved centroid."""
    spark = profiles.sparkSession
    features = _standardise_features(
        spark.read.parquet(files.join(model_path, "scaling"))
    )
    candidates = []
    for centroid in spark.read.parquet(files.join(model_path, "centres")).collect():
        distance = sum(
            (value - centroid[name]) ** 2
            for name, value in zip(PROFILE_FEATURES, features)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(centroid.zone).alias("zone"))
        )
    return profiles.withColumn("zone", F.array_min(F.array(*candidates))["zone"])


def _standardise_features(scaling: DataFrame) -> list[Column]:
    """Scale the profile features to zero mean and unit variance. Constant features become 0."""
    feature_stats = {row.feature: (row.mean, row.spread) for row in scaling.collect()}
    return [
        (_round_significant(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            PROFILE_FEATURES, map(feature_stats.get, PROFILE_FEATURES)
        )
    ]


def _round_significant(name: str) -> Column:
    return F.format_string(_ROUNDING_FORMAT, F.round(name, 12)).cast("double")


def _find_best_centroids(
    points: DataFrame, n_clusters: int, starts: int
) -> list[list[float]]:
    """Return the sorted centroids of the lowest-cost of `starts` runs with no empty clusters."""
    # Seeded initialisation samples points by position, so deterministic partitioning and ordering
    # make the zones reproducible.
    n_partitions = 1 + points.count() // settings.get_rows_per_task(points.sparkSession)
    sorted_points = points.repartition(n_partitions, "point").sortWithinPartitions(
        "point"
    )
    features = pin(
        sorted_points.select(array_to_vector("point").alias("features"), "count")
    )
    fits = []
    for seed in range(_MAX_INITIALISATIONS):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=1e-3, weightCol="count"
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
            fits.append((model.summary.trainingCost, centroids))
        if len(fits) == starts:
            break
    if not fits:
        raise ArithmeticError(
            f"No clustering with {n_clusters} occupied zones was found"
        )
    return min(fits)[1]
