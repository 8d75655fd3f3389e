"""Expressions for parsing and validating coordinates in degrees and computing distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, isnotnull, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0

# Bounding box of Brazil, including its islands.
LATITUDE_RANGE = (-34, 6)
LONGITUDE_RANGE = (-74, -28)

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\s*\z"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a string as `data_type`. Return null on overflow or input such as "-23,5" or "NaN"."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def to_coordinate(value: Column) -> Column:
    """Convert a string or float to a nine-decimal coordinate, or null if not a finite number."""
    return parse_number(value.cast("string"), "decimal(38,9)")


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check whether the coordinates are inside Brazil's bounding box. Never returns null."""
    in_bounds = col(latitude).between(*LATITUDE_RANGE) & col(longitude).between(
        *LONGITUDE_RANGE
    )
    return isnotnull(latitude) & isnotnull(longitude) & in_bounds


def distance_km(start: tuple[str, str], end: tuple[str, str]) -> Column:
    """Compute the great-circle distance between two (latitude, longitude) column pairs."""
    lat1, lon1, lat2, lon2 = (radians(name) for name in (*start, *end))
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert coordinates to Cartesian `x`, `y` and `z` on the unit sphere."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
