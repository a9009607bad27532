"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance between two points; null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z), avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )
