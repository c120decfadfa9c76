"""Column expressions for geographic positions, given as latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    floor,
    greatest,
    least,
    lit,
    log,
    radians,
    sin,
    tan,
)

EARTH_RADIUS_METRES = 6_371_008.8
METRES_PER_DEGREE = 111_195.0

# Web Mercator is cut off at this latitude, which makes the projected map square.
MERCATOR_LATITUDE_LIMIT = 85.0511


def is_valid_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check whether both coordinates are in range. Null and NaN are invalid; (0, 0) is valid."""
    return coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), lit(False))


def unit_vector(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> list[Column]:
    """Convert a position to x, y and z on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def mercator_x(longitude: Column) -> Column:
    """Convert a longitude to a normalized Web Mercator x coordinate, from 0 (west) to 1 (east)."""
    return (longitude + 180) / 360


def mercator_y(latitude: Column) -> Column:
    """Convert a latitude to a normalized Web Mercator y coordinate, from 0 (north) to 1 (south)."""
    lat_rad = radians(latitude)
    return (1 - log(tan(lat_rad) + 1 / cos(lat_rad)) / math.pi) / 2


def tile_index(mercator: Column, zoom: Column) -> Column:
    """Return the x or y index of the map tile that contains a normalized Mercator coordinate."""
    n_tiles = F.pow(2, zoom)
    return greatest(lit(0), least(floor(mercator * n_tiles), n_tiles - 1)).cast("int")
