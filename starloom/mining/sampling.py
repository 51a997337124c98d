"""Deterministic stratified sampling of complete orders, for audits and test warehouses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from starloom.functions.dates import month_key, parse_purchase_date
from starloom.functions.money import total
from starloom.operators.joins import lookup
from starloom.operators.ordering import OrderedGroups, group_size, position
from starloom.plans.sales import order_sales
from starloom.runtime.scratch import materialize


def sample_orders(raw: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Return all sales for exactly ceil(n / one_in) of each month's n orders, with the order's ``month_key``.

    The orders with the lowest id hashes in each month are selected. Each order is equally likely to be
    sampled, and the result is independent of row order and partitioning.
    """
    sales = order_sales(raw)
    order_hash = xxhash64(lit(seed), "order_id")
    orders = sales.groupBy("order_id").agg(
        month_key(F.min(parse_purchase_date())).alias("month_key")
    )
    sorted_orders = OrderedGroups.sort(orders, ["month_key"], [order_hash, "order_id"])
    ranked = sorted_orders.with_measures(place=position(), orders=group_size()).rows()
    sampled_orders = materialize(
        ranked.where((col("place") - 1) * one_in < col("orders")).select(
            *orders.columns
        )
    )
    # Rows above the maximum sampled hash cannot match, so filter them out before the shuffle.
    max_hash = sampled_orders.agg(F.max(order_hash)).first()[0]
    return lookup(sales.where(order_hash <= max_hash), sampled_orders, "order_id")


def summarize_sampled_orders(sample: DataFrame) -> DataFrame:
    """Return the item count and revenue for each sampled order."""
    by_order = sample.groupBy("order_id", "month_key")
    return by_order.agg(
        count("*").alias("items"), total("item_revenue").alias("revenue")
    )
