"""Geospatial distance and coordinate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points given in degrees.

    Returns exactly 0 for identical points, and null if any coordinate is null.
    """
    lat_term = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    lng_term = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term * lng_term
    )
    # Floating-point error can push the haversine slightly outside [0, 1].
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def to_cartesian(lat: str, lng: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": xy_radius * F.cos(F.radians(lng)),
        "y": xy_radius * F.sin(F.radians(lng)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }
