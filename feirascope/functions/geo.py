"""Distances between coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def haversine_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    # Clamp to 1: floating-point error can push the haversine of antipodal points just above it.
    return expr(
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(IF({haversine} > 1, 1, {haversine})))"
    )
