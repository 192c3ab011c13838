"""Geospatial expressions for latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether the coordinates are in range and not the placeholder (0, 0). Null and NaN are invalid."""
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return F.coalesce(in_range & ((lat != 0) | (lon != 0)), F.lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    haversine = _haversine(lat_b - lat_a) + cos_lat_product * _haversine(lon_b - lon_a)
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def _haversine(degrees: Column) -> Column:
    return F.sin(F.radians(degrees) / 2) ** 2
