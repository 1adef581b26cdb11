"""Geospatial distance and indexing functions.

Locations are indexed as 3D Cartesian points on the unit sphere. A cubic grid over these points
avoids the discontinuity at the antimeridian and distortion at the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from skyledger.functions.expressions import built_once

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Tolerance added to pruning bounds so that floating-point error never excludes a location on the boundary.
EPSILON = 1e-12


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(least(greatest(haversine, lit(0.0)), lit(1.0))))
    )


def chord_length(arc_length_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(arc_length_km / EARTH_RADIUS_KM, math.pi) / 2)


def with_cartesian_point(locations: DataFrame) -> DataFrame:
    """Add a ``point`` struct (x, y, z) that maps ``latitude`` and ``longitude`` onto the unit sphere."""
    return locations.withColumn("point", _cartesian_point())


@built_once
def _cartesian_point() -> Column:
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    coordinates = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(*[value.alias(axis) for axis, value in zip(AXES, coordinates)])


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the index of the cubic grid cell containing ``point``, as a struct of three integers."""
    return struct(*[floor(point[axis] / cell_size).alias(axis) for axis in AXES])


def bounding_box(point: Column) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of the points' axis-aligned bounding box."""
    return [
        struct(*[agg_func(point[axis]).alias(axis) for axis in AXES]).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def min_box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes. For a point, pass it as both corners."""
    gaps = [
        greatest(other_low[axis] - high[axis], low[axis] - other_high[axis], lit(0.0))
        for axis in AXES
    ]
    return sqrt(sum(gap * gap for gap in gaps))
