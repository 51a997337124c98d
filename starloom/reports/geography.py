"""Reports on trade flows, shipping distances and freight costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from starloom.functions.geo import CUSTOMER_POINT, SELLER_POINT, distance_km
from starloom.functions.money import total
from starloom.operators.joins import join_null_safe, lookup_all
from starloom.operators.nearest import join_nearest_site
from starloom.operators.quantiles import exact_median
from starloom.plans.sales import get_current_attribute, get_latest_members, sales
from starloom.schemas import CUSTOMER, SELLER


def compute_trade_flows(raw_df: DataFrame) -> DataFrame:
    """Aggregate items, revenue and mean freight by seller state and customer state, using current addresses."""
    state_lookups = {
        "seller_id": get_current_attribute(raw_df, SELLER, "seller_state"),
        "customer_id": get_current_attribute(raw_df, CUSTOMER, "customer_state"),
    }
    flows_df = (
        lookup_all(
            sales(raw_df).select(*state_lookups, "item_revenue", "freight_value"),
            state_lookups,
        )
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("items"),
            total("item_revenue").alias("revenue"),
            avg("freight_value").alias("mean_freight"),
        )
    )
    return flows_df.withColumn(
        "item_share",
        col("items") / F.sum("items").over(Window.partitionBy("seller_state")),
    )


def summarize_freight_by_distance(raw_df: DataFrame, band_km: int = 250) -> DataFrame:
    """Summarize freight and review scores by shipping distance band. Invalid coordinates give a null band."""
    shipments_df = sales(raw_df).withColumn(
        "km", distance_km(SELLER_POINT, CUSTOMER_POINT)
    )
    banded_df = shipments_df.withColumn(
        "band_km", (floor(col("km") / band_km) * band_km).cast("int")
    )
    means_df = banded_df.groupBy("band_km").agg(
        count("*").alias("items"),
        avg("km").alias("mean_km"),
        avg("freight_value").alias("mean_freight"),
        avg("review_score").alias("mean_score"),
    )
    medians_df = exact_median(banded_df, ["band_km"], "freight_value", "median_freight")
    summary_df = join_null_safe(means_df, medians_df, ["band_km"], "left")
    return summary_df.select(
        "band_km", "items", "mean_km", "mean_freight", "median_freight", "mean_score"
    )


def find_nearest_sellers(raw_df: DataFrame, radius_m: int = 50_000) -> DataFrame:
    """Return each customer's nearest seller and its distance in metres, or nulls if none is within ``radius_m``."""
    customers_df = (
        get_latest_members(raw_df, CUSTOMER)
        .select("customer_id", *CUSTOMER_POINT)
        .toDF("customer_id", "lat", "lng")
    )
    sellers_df = (
        get_latest_members(raw_df, SELLER)
        .select("seller_id", *SELLER_POINT)
        .toDF("site", "lat", "lng")
    )
    nearest_df = join_nearest_site(customers_df, sellers_df, radius_m)
    return nearest_df.select(
        "customer_id", col("site").alias("seller_id"), "distance_m"
    )
