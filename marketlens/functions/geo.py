"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two structs of ``lat`` and ``lng`` in degrees."""
    lat1, lng1, lat2, lng2 = (
        F.radians(point[axis])
        for point in (origin, destination)
        for axis in ("lat", "lng")
    )
    lat_term = F.sin((lat2 - lat1) / 2) ** 2
    lng_term = F.cos(lat1) * F.cos(lat2) * F.sin((lng2 - lng1) / 2) ** 2
    haversine = F.abs(lat_term + lng_term)
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
