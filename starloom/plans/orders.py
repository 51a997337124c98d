"""Order-grain facts. The extract repeats each order's payment and review on every line item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, desc, expr, greatest, lit

from starloom.functions.dates import date_key, parse_purchase_date
from starloom.functions.money import cents
from starloom.operators.joins import lookup
from starloom.operators.ordering import OrderedGroups, group_sum, position
from starloom.operators.relational import union_all
from starloom.plans.sales import order_sales
from starloom.runtime.scratch import materialize


def build_order_headers(raw: DataFrame) -> DataFrame:
    """Return one row per order with its item totals, counting its payment and review once.

    Two distinct counts in one aggregation would triple its input rows, so they are computed separately.
    Both results are partitioned by order, so joining them needs no extra shuffle.
    """
    by_order = order_sales(raw).groupBy("order_id")
    totals = by_order.agg(
        date_key(F.min(parse_purchase_date())).alias("date_key"),
        count("*").alias("items"),
        count_distinct("product_id").alias("products"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
        F.sum("item_revenue").alias("revenue"),
        F.max("total_payment_value").alias("payment"),
        avg("review_score").alias("review_score"),
    )
    parties = by_order.agg(
        F.min("customer_id").alias("customer_id"),
        count_distinct("seller_id").alias("sellers"),
    )
    key_and_count_columns = (
        "order_id",
        "date_key",
        "customer_id",
        "items",
        "products",
        "sellers",
    )
    measure_columns = (
        "price_total",
        "freight_total",
        "revenue",
        "payment",
        "review_score",
    )
    return totals.join(parties, "order_id").select(
        *key_and_count_columns, *measure_columns
    )


def allocate_payments(raw: DataFrame) -> DataFrame:
    """Allocate each order's payment to its sellers in proportion to revenue, so that the cents add up exactly.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the largest remainders,
    with ties broken by lowest seller ID. The payment is split equally if no seller has positive revenue.
    Null and negative payments are excluded.
    """
    seller_weights = materialize(
        order_sales(raw)
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum(greatest(cents("item_revenue"), lit(0))).alias("weight_cents"),
            F.max("total_payment_value").alias("payment"),
        )
    )
    order_totals = seller_weights.groupBy("order_id").agg(
        F.max(cents("payment")).alias("payment_cents"),
        F.sum("weight_cents").alias("order_weight"),
        count("*").alias("sellers"),
    )
    # Each share is ``claim / whole``. Use a decimal because multiplying two cent amounts can overflow a BIGINT.
    shares = materialize(
        lookup(
            seller_weights.drop("payment"),
            order_totals.where("payment_cents >= 0"),
            "order_id",
        )
        .withColumn(
            "claim",
            expr(
                "CAST(payment_cents AS DECIMAL(19)) * if(order_weight > 0, weight_cents, 1)"
            ),
        )
        .withColumn("whole", expr("if(order_weight > 0, order_weight, sellers)"))
        .selectExpr(
            "order_id",
            "seller_id",
            "weight_cents",
            "whole",
            "claim div whole AS paid_cents",
            "claim % whole AS rest",
        )
    )
    # Rank only shares with a remainder: most have none and cannot receive an extra cent.
    adjusted_shares = (
        OrderedGroups.sort_many(
            shares.where("rest > 0"), ["order_id"], [desc("rest"), "seller_id"]
        )
        .with_measures(place=position(), all_rests=group_sum("rest"))
        .rows()
        .withColumn(
            "paid_cents", expr("paid_cents + if(place <= all_rests div whole, 1, 0)")
        )
    )
    allocations = union_all([shares.where("rest = 0"), adjusted_shares])
    return allocations.select("order_id", "seller_id", "weight_cents", "paid_cents")
