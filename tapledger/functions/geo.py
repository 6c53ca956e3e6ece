"""Geospatial column expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that coordinates are in range and not (0, 0), which readers send without a GPS fix."""
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return F.expr(f"{in_range} AND ({latitude} != 0 OR {longitude} != 0)")


def haversine_metres(
    latitude_a: Column | str,
    longitude_a: Column | str,
    latitude_b: Column | str,
    longitude_b: Column | str,
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    lat_a_rad = F.radians(latitude_a)
    lat_b_rad = F.radians(latitude_b)
    lat_term = F.pow(F.sin((lat_b_rad - lat_a_rad) / 2), 2)
    lon_term = F.pow(F.sin((F.radians(longitude_b) - F.radians(longitude_a)) / 2), 2)
    half_chord = F.sqrt(lat_term + F.cos(lat_a_rad) * F.cos(lat_b_rad) * lon_term)
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_M
    )


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert coordinates to Earth-centred ``x``, ``y`` and ``z`` in metres.

    A grid over these has no discontinuity at the antimeridian and no distortion at the poles.
    """
    xy_radius = f"{EARTH_RADIUS_M}D * cos(radians({latitude}))"
    return {
        "x": F.expr(f"{xy_radius} * cos(radians({longitude}))"),
        "y": F.expr(f"{xy_radius} * sin(radians({longitude}))"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians({latitude}))"),
    }
