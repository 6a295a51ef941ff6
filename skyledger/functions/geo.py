"""Geospatial expressions that represent positions as points on the unit sphere.

The chord distance between two such points increases with their great-circle distance, so
proximity checks need no trigonometry, and a 3D grid needs no special case for the poles or the
antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

Point = Sequence[Column]


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """Convert coordinates in degrees to x, y and z. Each position maps to exactly one vector."""
    cos_lat = F.when(F.abs(latitude) == 90, 0.0).otherwise(F.cos(F.radians(latitude)))
    lon_rad = F.radians(F.when(longitude == 180, -180.0).otherwise(longitude))
    return [
        cos_lat * F.cos(lon_rad),
        cos_lat * F.sin(lon_rad),
        F.sin(F.radians(latitude)),
    ]


def point(prefix: str = "") -> list[Column]:
    """Return the `x`, `y` and `z` columns, with an optional prefix such as `other_` or `box.`."""
    return [F.col(prefix + axis) for axis in AXES]


def length(vector: Point) -> Column:
    """Return the Euclidean length of a vector."""
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def chord_distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two unit vectors."""
    return length([p - q for p, q in zip(a, b)])


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to an inclusive chord length threshold.

    A tolerance of a few nanometres keeps rounding error from excluding points on the boundary.
    """
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-15


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def z_order(vector: Point) -> Column:
    """Return the Z-order (Morton) code. Points with close codes tend to be close in space."""
    bits = 21
    quantised = [F.floor((axis + 1) / 2 * (2**bits - 1)) for axis in vector]

    def interleave(code: Column, bit: Column) -> Column:
        x, y, z = (F.getbit(coord, bit) for coord in quantised)
        return code * 8 + x * 4 + y * 2 + z

    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0).cast("bigint"), interleave
    )
