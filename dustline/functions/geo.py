"""Coordinates, grid cells and distances on a spherical Earth.

A *position* is a struct of Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres. This
representation needs no special handling for the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from dustline.functions.numbers import parse_decimal

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
MAP_CELLS_PER_DEGREE = 10
MAP_CELL = ("cell_lat", "cell_lon")


def parse_latitude(text: Column) -> Column:
    """Parse a latitude in degrees north; return null unless it is a decimal number within ±90."""
    degrees = parse_decimal(text)
    return when(F.abs(degrees) <= 90, degrees)


def parse_longitude(text: Column) -> Column:
    """Parse a longitude in degrees east; return null unless it is a decimal number within ±180."""
    degrees = parse_decimal(text)
    return when(F.abs(degrees) <= 180, degrees)


def has_valid_location(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are non-null and not (0, 0), which devices report without a GPS fix."""
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def map_cell(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return the two index columns of the 0.1-degree grid cell containing a location."""
    return {
        name: floor(degrees * MAP_CELLS_PER_DEGREE).cast("int")
        for name, degrees in zip(MAP_CELL, (latitude, longitude))
    }


def position(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = cos(lat_rad) * EARTH_RADIUS_M
    return struct(
        (axis_distance * cos(lon_rad)).alias("x"),
        (axis_distance * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(x * x + y * y + z * z)


def chord_distance(position_a: Column, position_b: Column) -> Column:
    """Return the straight-line distance between two positions, in metres."""
    return length(*(position_a[axis] - position_b[axis] for axis in AXES))


def chord_to_great_circle_distance(chord_length: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return floor(asin(least(chord_length / diameter, lit(1.0))) * diameter + 0.5)


def chord_limit(radius_m: int) -> float:
    """Return the chord length below which the rounded great-circle distance is at most ``radius_m``."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin((radius_m + 0.5) / diameter)
