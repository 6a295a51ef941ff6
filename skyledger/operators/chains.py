"""Distance-based (single-linkage) clustering that avoids enumerating all pairs of points.

Space is divided into grid cells small enough that all points in a cell are within the distance
threshold of each other. Each non-empty cell becomes one graph node, regardless of its point count,
and two nodes share an edge if any two of their points are within the threshold. Bounding boxes
resolve most node pairs. The rest are subdivided until few enough points remain to compare directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators import grid
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.sources.workspace import pin

# Subdivisions per axis at each refinement. Must be a power of two so that boxes nest.
_SPLIT_FACTOR = 8

# Stop subdividing and compare points directly once no box pair needs more than this many
# comparisons, or at the maximum depth, where boxes are only centimetres wide.
_MAX_DIRECT_COMPARISONS = 4096
_MAX_DEPTH = 8

_SEARCH_CELL_SIZE_FACTOR = 5

# Node IDs reserve enough range to encode every day of the years 1 to 9999.
_DAY_RANGE = 2**22


def cluster_by_distance(
    points: DataFrame, max_distance_km: float, key: str, day: str | None = None
) -> DataFrame:
    """Cluster points (`x`, `y`, `z`) by distance and add the cluster ID as `chain`.

    Points within `max_distance_km` of each other are linked, and clusters are the connected
    components. If `day` names a date column, linked points must also be at most one day apart.
    `key` names a column that identifies points and is used only for salting.
    """
    max_chord = geo.km_to_chord(max_distance_km)
    cell_size = max_chord / math.sqrt(3) * (1 - 1e-9)
    cells_per_axis = 2 * math.ceil(1 / cell_size) + 3
    if cells_per_axis**3 * (_DAY_RANGE if day else 1) >= 2**63:
        raise ValueError(
            f"A reach of {max_distance_km} km is too short to number the grid"
        )

    indexed = grid.with_cell(points, geo.point(), cell_size)
    indexed = indexed.withColumn("_day", F.unix_date(day) if day else F.lit(0))
    node_id = F.col("_day").cast("bigint")
    for name in grid.CELL_COLUMNS:
        node_id = node_id * cells_per_axis + F.col(name)
    indexed = pin(indexed.withColumn("node", node_id).drop(*grid.CELL_COLUMNS))

    labels = connected_components(
        _build_edges(indexed, max_chord, cell_size, [0, 1] if day else [0])
    )
    labelled = lookup_join(indexed, labels, ["node"], key, "left")
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias("chain")
    )


def _build_edges(
    points: DataFrame, max_chord: float, cell_size: float, day_offsets: list[int]
) -> DataFrame:
    """Return edges (`a`, `b`) between nodes that have a pair of points within `max_chord`.

    A pair of bounding boxes produces an edge if their sample points are within range, and is pruned
    if the minimum distance between the boxes is out of range. The remaining pairs are subdivided,
    unless their nodes already share an edge.
    """
    samples_in_range = (
        geo.chord_distance(geo.point("first.sample_"), geo.point("second.sample_"))
        <= max_chord
    )
    boxes_in_range = _bbox_distance() <= max_chord
    comparisons = F.col("first.size").cast("double") * F.col("second.size")

    pairs = pin(
        _find_candidate_pairs(points, max_chord, cell_size, day_offsets).filter(
            boxes_in_range
        )
    )
    edges = pairs.filter(samples_in_range).select("a", "b")
    for depth in range(1, _MAX_DEPTH + 1):
        unresolved = pairs.filter(~samples_in_range)
        if depth > 1:
            unresolved = unresolved.join(edges, ["a", "b"], "left_anti")
        max_comparisons = unresolved.agg(F.max(comparisons)).first()[0]
        if max_comparisons is None:
            break
        is_final_pass = (
            max_comparisons <= _MAX_DIRECT_COMPARISONS or depth == _MAX_DEPTH
        )
        child_key = (
            F.struct(*geo.AXES) if is_final_pass else _subcell_key(cell_size, depth)
        )
        keyed_points = points.withColumns(
            {"parent": _subcell_key(cell_size, depth - 1), "part": child_key}
        )
        pairs = _refine_box_pairs(
            unresolved,
            keyed_points.groupBy("node", "parent", "part").agg(*_bbox_aggregates()),
        )
        if not is_final_pass:
            pairs = pin(pairs.filter(boxes_in_range))
        edges = edges.union(pairs.filter(samples_in_range).select("a", "b").distinct())
        if is_final_pass:
            break
    return edges


def _subcell_key(cell_size: float, depth: int) -> Column:
    """Return the key of the subcell containing a point after `depth` subdivisions of its cell."""
    return F.array(
        *[F.floor(axis / cell_size * _SPLIT_FACTOR**depth) for axis in geo.point()]
    )


def _bbox_aggregates() -> list[Column]:
    """Return aggregates for a group's point count, bounding box and one sample point."""
    point_hash = F.xxhash64(*geo.AXES)
    columns = [F.count("*").alias("size")]
    for axis in geo.AXES:
        columns += [
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
            F.min_by(axis, point_hash).alias(f"sample_{axis}"),
        ]
    return columns


def _bbox_struct() -> Column:
    bounds = [
        f"{bound}_{axis}" for bound in ("low", "high", "sample") for axis in geo.AXES
    ]
    return F.struct("part", "size", *bounds)


def _bbox_distance() -> Column:
    """Return the minimum distance between the bounding boxes `first` and `second`."""
    gaps = []
    for axis in geo.AXES:
        gap_above = F.col(f"first.low_{axis}") - F.col(f"second.high_{axis}")
        gap_below = F.col(f"second.low_{axis}") - F.col(f"first.high_{axis}")
        gaps.append(F.greatest(gap_above, gap_below, F.lit(0.0)))
    return geo.length(gaps)


def _find_candidate_pairs(
    points: DataFrame, max_chord: float, cell_size: float, day_offsets: list[int]
) -> DataFrame:
    """Return each pair of nodes that share a search cell, exactly once.

    The grid geometry bounds the number of nodes per search cell.
    """
    search_cell_size = _SEARCH_CELL_SIZE_FACTOR * max_chord
    boxes = points.groupBy(
        "node", "_day", _subcell_key(cell_size, 0).alias("part")
    ).agg(*_bbox_aggregates())
    # Pad the search radius: a target is indexed by its sample point, which may be one cell width
    # away from its nearest point.
    low, high = geo.point("low_"), geo.point("high_")
    probes = grid.explode_nearby_cells(
        boxes, low, high, max_chord + cell_size, search_cell_size
    )
    days = F.array(*[F.col("_day") + offset for offset in day_offsets])
    probes = probes.select(
        *grid.CELL_COLUMNS,
        F.explode(days).alias("_day"),
        F.col("node").alias("a"),
        _bbox_struct().alias("first"),
    )
    targets = grid.with_cell(boxes, geo.point("sample_"), search_cell_size).select(
        *grid.CELL_COLUMNS,
        "_day",
        F.col("node").alias("b"),
        _bbox_struct().alias("second"),
    )
    pairs = probes.join(targets.hint("merge"), [*grid.CELL_COLUMNS, "_day"])
    return pairs.filter(F.col("a") < F.col("b")).select("a", "b", "first", "second")


def _refine_box_pairs(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Expand each pair of bounding boxes into all pairs of their child boxes."""
    for node_col, box_col in (("a", "first"), ("b", "second")):
        children = boxes.select(
            F.col("node").alias(node_col), "parent", _bbox_struct().alias(box_col)
        )
        pairs = pairs.withColumn("parent", F.col(f"{box_col}.part")).drop(box_col)
        pairs = pairs.join(children.hint("merge"), [node_col, "parent"]).drop("parent")
    return pairs
