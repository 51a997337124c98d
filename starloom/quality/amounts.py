"""Detect payment mismatches and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from starloom.functions.money import cents, total
from starloom.operators.joins import lookup
from starloom.operators.quantiles import order_statistics, quantile_position
from starloom.plans.sales import order_sales, sales, with_category
from starloom.runtime.scratch import materialize


def find_payment_mismatches(raw: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Return the orders whose payment is missing or differs from their item total by more than the tolerance."""
    orders = (
        order_sales(raw)
        .groupBy("order_id")
        .agg(
            total(cents("item_revenue")).alias("item_cents"),
            F.max("total_payment_value").alias("payment"),
        )
        .select("order_id", "item_cents", cents("payment").alias("paid_cents"))
        .withColumn("gap_cents", col("paid_cents") - col("item_cents"))
    )
    difference = col("gap_cents")
    status = (
        when(difference.isNull(), "no_payment")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return orders.where(
        difference.isNull() | (F.abs(difference) > tolerance_cents)
    ).withColumn("status", status)


def find_price_outliers(raw: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return the sales whose price is not positive or is an outlier within its category.

    An outlier is more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.
    """
    priced_sales = sales(raw).where(isnotnull("price"))
    items = materialize(
        with_category(
            priced_sales.select(
                "order_id",
                "product_id",
                "seller_id",
                cents("price").alias("price_cents"),
            ),
            raw,
        )
    )
    positions = {
        "q1_cents": quantile_position(1, 4),
        "q3_cents": quantile_position(3, 4),
    }
    quartiles = materialize(
        order_statistics(items, ["category"], "price_cents", positions)
    )
    price = col("price_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    margin = iqr_multiplier * (q3 - q1)
    return (
        lookup(items, quartiles, "category", null_safe=True)
        .where((price <= 0) | ~price.between(q1 - margin, q3 + margin))
        .select(
            "order_id",
            "product_id",
            "seller_id",
            "category",
            "price_cents",
            "q1_cents",
            "q3_cents",
        )
    )
