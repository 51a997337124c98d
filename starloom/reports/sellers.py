"""Seller reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from starloom.functions.dates import parse_purchase_date, parse_purchase_timestamp
from starloom.functions.money import cents, total, sum_amounts
from starloom.functions.text import is_non_empty
from starloom.operators.as_of import as_of_join
from starloom.plans.sales import BUYER_ID, LOW_SCORE, get_current_attribute, sales
from starloom.plans.seller_history import build_seller_history
from starloom.schemas import SELLER


def build_seller_scorecards(raw_df: DataFrame) -> DataFrame:
    """Compute sales and review metrics per seller. Each reviewed order counts once, using its lowest score.

    Grouping sets pre-aggregate by (seller, order), (seller, product) and (seller, buyer) in a single scan. This
    avoids skew from large sellers and turns each distinct count into a plain count.
    """
    distinct_cols = ["order_id", "product_id", BUYER_ID]
    partial_agg_df = (
        sales(raw_df)
        .withColumn("sale_date", parse_purchase_date())
        .groupingSets(
            [["seller_id", col_name] for col_name in distinct_cols],
            "seller_id",
            *distinct_cols
        )
        .agg(
            count("*").alias("items"),
            F.sum("item_revenue").alias("revenue"),
            F.min("review_score").alias("score"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    # Every sale has a product, so the product grouping set counts each sale exactly once.
    is_product_group = isnotnull("product_id")
    order_score = when(is_non_empty("order_id"), col("score"))
    return partial_agg_df.groupBy("seller_id").agg(
        F.sum(when(is_product_group, col("items"))).alias("items"),
        count_if(is_non_empty("order_id")).alias("orders"),
        count_if(is_product_group).alias("products"),
        count_if(is_non_empty(BUYER_ID)).alias("buyers"),
        total(when(is_product_group, col("revenue"))).alias("revenue"),
        count(order_score).alias("reviewed_orders"),
        avg(order_score).alias("mean_score"),
        avg((order_score <= LOW_SCORE).cast("double")).alias("low_share"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )


def compare_historical_and_current_states(raw_df: DataFrame) -> DataFrame:
    """Aggregate sales with an exact timestamp by the seller's state at the time of sale and its current state.

    The star schema keeps only a seller's latest address, so a relocation reassigns all its past sales. Rows where
    the two states differ show how much revenue the star schema's reports attribute to the wrong state.
    """
    sales_by_timestamp_df = (
        sales(raw_df)
        .groupBy("seller_id", parse_purchase_timestamp().alias("sold_at"))
        .agg(
            count("*").alias("items"),
            total(cents("item_revenue")).alias("revenue_cents"),
        )
    )
    history_df = build_seller_history(raw_df).select(
        "seller_id", "valid_from", col("seller_state").alias("state_then")
    )
    return (
        as_of_join(
            sales_by_timestamp_df.where(isnotnull("sold_at")),
            history_df,
            "seller_id",
            "sold_at",
            "valid_from",
        )
        .groupBy("seller_id", "state_then")
        .agg(*sum_amounts("items", "revenue_cents"))
        .join(
            get_current_attribute(raw_df, SELLER, "seller_state").toDF(
                "seller_id", "state_now"
            ),
            "seller_id",
        )
        .groupBy("state_then", "state_now")
        .agg(count("*").alias("sellers"), *sum_amounts("items", "revenue_cents"))
    )
