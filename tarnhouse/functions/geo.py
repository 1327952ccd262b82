"""Geospatial column expressions. Coordinates are in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, conv, cos, floor, radians, sin, sqrt, when

from tarnhouse.functions.parsing import as_column, null_to_false

EARTH_RADIUS_KM = 6371.0

_Z_ORDER_STEPS = 2**28


class BoundingBox(NamedTuple):
    """A latitude and longitude range with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column | str, longitude: Column | str) -> Column:
        """Check whether the point is inside the box. Returns false if either coordinate is null."""
        return null_to_false(
            as_column(latitude).between(self.south, self.north)
            & as_column(longitude).between(self.west, self.east)
        )


GLOBAL_BOUNDS = BoundingBox(-90, 90, -180, 180)


def is_valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that both coordinates are in range and non-zero. The sources use 0 for missing values."""
    return (
        GLOBAL_BOUNDS.contains(latitude, longitude)
        & (as_column(latitude) != 0)
        & (as_column(longitude) != 0)
    )


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Compute the great-circle distance between two points, in kilometers."""
    lat_term = sin(radians(as_column(lat2) - as_column(lat1)) / 2) ** 2
    lon_term = sin(radians(as_column(lon2) - as_column(lon1)) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    # Clamp to 1, since floating-point error can push the value slightly above it for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    latitude = radians(latitude)
    longitude = radians(longitude)
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def z_order(latitude: Column | str, longitude: Column | str) -> Column:
    """Interleave the coordinates' bits into a Z-order (Morton) code, a sort key that preserves spatial locality."""

    def spread_bits(degrees: Column | str) -> Column:
        # Parsing the binary digits as base 4 inserts a zero bit before each one.
        quantized = floor((as_column(degrees) + 180) / 360 * _Z_ORDER_STEPS)
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(latitude) * 2 + spread_bits(longitude)
