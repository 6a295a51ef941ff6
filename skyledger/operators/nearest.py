"""Exact k-nearest-neighbour search on the sphere, with no distance limit.

Sorting points along a Z-order curve gives each point k approximate neighbours, and the farthest of
them bounds its search radius. Each point then searches a grid whose cell size matches that radius,
so only a few candidates are compared in both dense and sparse regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators import grid
from skyledger.operators.joins import salted_join
from skyledger.sources.workspace import pin

_GRID_GROWTH = 4.0
_DIAMETER = 2.0

# Distances that round to the same metre are ties, so the search radius is padded to include them.
_TIE_MARGIN = geo.km_to_chord(0.0011)


def find_nearest_neighbours(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return the k nearest neighbours of each point as (key, place, neighbour_id, distance_m).

    `points` must have a unique `key` and `x`, `y`, `z` columns. `place` ranks neighbours by distance
    in whole metres, then by key. Points with identical coordinates are neighbours at distance 0.
    """
    points = pin(points.select(key, *geo.AXES))
    # Among points with identical coordinates, only the first k + 1 can be selected as neighbours,
    # and a single search covers all of them.
    row_number = F.row_number().over(Window.partitionBy(*geo.AXES).orderBy(key))
    candidates = pin(
        _with_search_radius(
            points.withColumn("turn", row_number).filter(F.col("turn") <= k + 1), k
        )
    )
    matches = _search_within_radius(
        candidates.filter(F.col("turn") == 1), candidates, key
    )
    nearest_by_position = _keep_nearest(matches, list(geo.AXES), k + 1).drop("place")
    is_not_self = F.col(key) != F.col("neighbour_id")
    pairs = salted_join(points, nearest_by_position, geo.AXES, key).filter(is_not_self)
    return _keep_nearest(pairs, [key], k).select(
        key, "place", "neighbour_id", "distance_m"
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a search `radius` containing at least k other points, and the matching grid `level`."""
    z_ordered = (
        points.withColumn("_curve", geo.z_order(geo.point()))
        .repartitionByRange("_curve", *geo.AXES)
        .withColumn("_stretch", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_stretch").orderBy("_curve", *geo.AXES).rowsBetween(-k, k)
    )
    with_neighbours = z_ordered.withColumn(
        "_near", F.collect_list(F.struct(*geo.AXES)).over(window)
    )
    distances = F.transform(
        "_near",
        lambda p: geo.chord_distance(geo.point(), [p[axis] for axis in geo.AXES]),
    )
    radius = (
        F.coalesce(F.get(F.sort_array(distances), k), F.lit(_DIAMETER)) + _TIE_MARGIN
    )
    with_radius = with_neighbours.select(*points.columns, radius.alias("radius"))
    return with_radius.withColumn(
        "level", F.ceil(F.log(_GRID_GROWTH, 2 * F.col("radius"))).cast("int")
    )


def _search_within_radius(
    query_points: DataFrame, candidates: DataFrame, key: str
) -> DataFrame:
    """Pair each query point's position with every candidate within its search radius."""
    # Safe to collect: about fourteen levels cover everything from one metre to the whole globe.
    levels = [row.level for row in query_points.select("level").distinct().collect()]
    cell_size = F.pow(F.lit(_GRID_GROWTH), F.col("level"))
    query_position = geo.point()
    candidate_position = geo.point("other_")

    probes = query_points.select(*geo.AXES, "radius", "level")
    probes = grid.explode_nearby_cells(
        probes, query_position, query_position, F.col("radius"), cell_size
    )
    targets = candidates.select(
        F.col(key).alias("neighbour_id"),
        *[F.col(axis).alias(f"other_{axis}") for axis in geo.AXES],
        F.explode(F.lit(sorted(levels)).cast("array<int>")).alias("level"),
    )
    targets = grid.with_cell(targets, candidate_position, cell_size)
    chord_distance = geo.chord_distance(query_position, candidate_position)
    distance_m = F.round(geo.chord_to_km(chord_distance) * 1000).cast("bigint")
    return (
        salted_join(targets, probes, ["level", *grid.CELL_COLUMNS], "neighbour_id")
        .filter(chord_distance <= F.col("radius"))
        .select(*geo.AXES, "neighbour_id", distance_m.alias("distance_m"))
    )


def _keep_nearest(pairs: DataFrame, by: list[str], limit: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy("distance_m", "neighbour_id")
    )
    return pairs.withColumn("place", rank).filter(F.col("place") <= limit)
