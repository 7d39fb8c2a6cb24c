"""Geospatial expressions based on a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

# Loggers report (0, 0) when they have no GPS fix.
HAS_GPS_FIX = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"


def haversine_distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance in metres. The haversine formula gives exactly 0 for identical points."""

    def haversine(start_col: str, end_col: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end_col) - F.col(start_col)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord = F.sqrt(haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))


def to_ecef() -> tuple[Column, Column, Column]:
    """Return Earth-centred (ECEF) coordinates in metres, which are continuous at the antimeridian and the poles."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return (
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )
