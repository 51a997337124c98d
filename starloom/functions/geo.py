"""Geospatial expressions on a spherical Earth. A point is a pair of (latitude, longitude) column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0

Point = tuple[str, str]
CUSTOMER_POINT: Point = ("cust_lat", "cust_lng")
SELLER_POINT: Point = ("seller_lat", "seller_lng")


def is_valid(point: Point) -> Column:
    """Return true if both coordinates are non-null and within their valid degree ranges. Never null."""
    lat, lng = point
    return coalesce((F.abs(lat) <= 90) & (F.abs(lng) <= 180), lit(False))


def is_plausible(point: Point) -> Column:
    """Return true if the point is valid and not (0, 0), which geocoders return on failure. Never null."""
    return is_valid(point) & ((col(point[0]) != 0) | (col(point[1]) != 0))


def distance_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance with the haversine formula; null unless both points are valid."""
    delta_lat, delta_lng = (radians(col(b) - col(a)) for a, b in zip(start, end))
    cos_lat_product = cos(radians(start[0])) * cos(radians(end[0]))
    haversine = F.pow(sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        sin(delta_lng / 2), 2
    )
    distance = 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
    return when(is_valid(start) & is_valid(end), distance)


def cartesian_km(point: Point) -> list[Column]:
    """Convert to Earth-centred x, y and z. A grid over these has no discontinuity at the poles or the antimeridian."""
    lat, lng = (radians(col_name) for col_name in point)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lng), xy_radius * sin(lng), EARTH_RADIUS_KM * sin(lat)]
