"""Earth-centred Cartesian coordinates and great-circle distances.

A position is a point (x, y, z) in kilometres from the centre of a spherical Earth. Unlike latitude and
longitude, these coordinates have no discontinuity at the antimeridian and no singularity at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to an (x, y, z) struct; null if either is null or out of range."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    point = struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )
    return when((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), point)


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(x * x + y * y + z * z)


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord (straight-line) length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord (straight-line) length to a great-circle distance."""
    sin_half_angle = chord_km / (2 * EARTH_RADIUS_KM)
    return asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle)) * (
        2 * EARTH_RADIUS_KM
    )


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two positions, or null if either is null."""
    return chord_to_arc_km(length(*(start[axis] - end[axis] for axis in AXES)))
