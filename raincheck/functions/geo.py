"""Geospatial expressions for a spherical Earth, with a grid index for proximity search.

A *point* is a struct of Earth-centred Cartesian coordinates ``(x, y, z)`` in kilometres. A 3D grid over
these points avoids the discontinuity at the antimeridian and distortion at the poles, and Euclidean
distance increases monotonically with great-circle distance. Columns are passed by name.
"""

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
_AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the haversine distance between two positions given in degrees."""
    sin_half_dlat = sin(radians(col(latitude_b) - col(latitude_a)) / 2)
    sin_half_dlon = sin(radians(col(longitude_b) - col(longitude_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def to_point() -> Column:
    """Convert ``latitude`` and ``longitude`` to a Cartesian point."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *(
            (EARTH_RADIUS_KM * component).alias(axis)
            for component, axis in zip(unit_vector, _AXES)
        )
    )


def euclidean_distance_km(point_a: str, point_b: str) -> Column:
    """Compute the Euclidean distance between two points."""
    return _vector_norm(f"{point_a}.{axis} - {point_b}.{axis}" for axis in _AXES)


def grid_cell(point: str, cell_size_km: float) -> Column:
    """Return the grid cell containing the point."""
    return expr(
        _vector_sql(f"floor({point}.{axis} / {cell_size_km!r}D)" for axis in _AXES)
    )


def neighbouring_cells(point: str, cell_size_km: float) -> Column:
    """Return the eight grid cells that cover a radius of half the cell size around the point."""
    axis_indices = (
        [
            f"floor({point}.{axis} / {cell_size_km!r}D - 0.5D) + {offset}"
            for offset in (0, 1)
        ]
        for axis in _AXES
    )
    return expr(f"array({', '.join(map(_vector_sql, product(*axis_indices)))})")


def bounding_box(point: str) -> Column:
    """Aggregate points into their bounding box, a struct with corners ``low`` and ``high``."""
    low, high = (
        _vector_sql(f"{agg_func}({point}.{axis})" for axis in _AXES)
        for agg_func in ("min", "max")
    )
    return expr(f"struct({low} AS low, {high} AS high)")


def point_to_box(point: str) -> Column:
    """Return the zero-size bounding box of a single point."""
    return expr(f"struct({point} AS low, {point} AS high)")


def min_box_distance_km(box_a: str, box_b: str) -> Column:
    """Compute the minimum Euclidean distance between two bounding boxes."""
    return _vector_norm(
        f"greatest({box_a}.low.{axis} - {box_b}.high.{axis}, {box_b}.low.{axis} - {box_a}.high.{axis}, 0D)"
        for axis in _AXES
    )


def _vector_sql(parts: Iterable[str]) -> str:
    return "struct({} AS x, {} AS y, {} AS z)".format(*parts)


def _vector_norm(parts: Iterable[str]) -> Column:
    return sqrt(expr(" + ".join(f"({part}) * ({part})" for part in parts)))
