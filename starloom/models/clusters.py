"""Cluster buyers into segments and delivery points into zones using k-means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, get, greatest, lit, stddev_pop, struct

from starloom.functions.geo import CUSTOMER_POINT, is_valid
from starloom.functions.text import is_non_empty
from starloom.models.fitting import fit_centres, log_scale, nearest_centre
from starloom.plans.sales import buyer_sales, sales
from starloom.reports.buyers import compute_buyer_totals
from starloom.runtime.scratch import materialize

_RFM_COLUMNS = ("recency_days", "orders", "revenue")


def segment_buyers(raw: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each buyer a ``segment`` by clustering on log-scaled, standardised recency, orders and revenue.

    Segments are numbered by recency, most recently active first.
    """
    revenue = greatest(F.sum("item_revenue"), lit(0.0)).alias("revenue")
    buyers = compute_buyer_totals(
        buyer_sales(raw).where(is_non_empty("order_id")), revenue
    )
    log_features = [log_scale(name) for name in _RFM_COLUMNS]
    stats = buyers.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    features = {
        f"{name}_axis": (value - mean) / stddev if stddev else lit(0.0)
        for name, value, (mean, stddev) in zip(_RFM_COLUMNS, log_features, stats)
    }
    scaled = buyers.withColumns(features)
    centres = fit_centres(
        materialize(scaled.groupBy(*features).count()),
        list(features),
        "count",
        num_segments,
    )
    return scaled.select(
        *buyers.columns, nearest_centre(list(features), centres).alias("segment")
    )


def cluster_delivery_zones(raw: DataFrame, num_zones: int = 12) -> DataFrame:
    """Return each valid delivery point with its sales count and nearest centre from sales-weighted k-means."""
    deliveries = sales(raw).where(is_valid(CUSTOMER_POINT))
    points = materialize(
        deliveries.groupBy(*CUSTOMER_POINT).agg(count("*").alias("items"))
    )
    centres = fit_centres(points, CUSTOMER_POINT, "items", num_zones)
    lats, lngs = (
        lit([centre[axis] for centre in centres]).cast("array<double>")
        for axis in range(2)
    )
    clustered = points.withColumn("zone_no", nearest_centre(CUSTOMER_POINT, centres))
    return clustered.withColumns(
        {"centre_lat": get(lats, "zone_no"), "centre_lng": get(lngs, "zone_no")}
    )
