"""Shipping distance feature shared by several models."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from starloom.functions.geo import (
    CUSTOMER_POINT,
    SELLER_POINT,
    distance_km,
    is_plausible,
)


def shipping_km() -> Column:
    """Return a raw row's uncapped seller-to-customer distance, or null unless both points are plausible."""
    return when(
        is_plausible(SELLER_POINT) & is_plausible(CUSTOMER_POINT),
        distance_km(SELLER_POINT, CUSTOMER_POINT),
    )
