"""Approximate aggregations using bounded-size sketches that are built in parallel and merged losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
)

from starloom.plans.sales import BUYER_ID, buyer_sales, sales, with_category

ID_COLUMNS = ("order_id", BUYER_ID, "customer_id", "product_id", "seller_id")
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14
# Per-task frequency sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def buyer_sketches(raw: DataFrame) -> DataFrame:
    """Return the sales count and a HyperLogLog sketch of buyers per customer state and month."""
    month = substring(col("sale_date").cast("string"), 1, 7)
    by_month = buyer_sales(raw).groupBy("customer_state", month.alias("month"))
    return by_month.agg(
        count("*").alias("items"),
        hll_sketch_agg(BUYER_ID, _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state for each month, each year and ``all``, from :func:`buyer_sketches`."""
    periods = array("month", substring("month", 1, 4), lit("all"))
    by_period = sketches.withColumn("period_label", explode(periods)).groupBy(
        "customer_state", "period_label"
    )
    buyers = hll_sketch_estimate(hll_union_agg("sketch"))
    return by_period.agg(F.sum("items").alias("items"), buyers.alias("buyers"))


def estimate_price_quantiles(raw: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate price quantiles per category. Each is an observed price with a rank error of at most 1/accuracy."""
    estimates = percentile_approx("price", list(PRICE_QUANTILES.values()), accuracy)
    by_category = with_category(sales(raw).where(isnotnull("price")), raw).groupBy(
        "category"
    )
    return by_category.agg(
        count("*").alias("items"),
        *(estimates[index].alias(name) for index, name in enumerate(PRICE_QUANTILES)),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = ID_COLUMNS, threshold: float = 1 / 500
) -> DataFrame:
    """Find every value in each column whose relative frequency is at least ``threshold``.

    Values below half the threshold are never returned, and the estimation error is under a quarter of the
    threshold. Frequent-item sketches are built in one scan, so the ids themselves are never shuffled.
    """
    max_tracked = round(16 / threshold)
    partial_sketches = (
        df.select(*columns, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("row_count"),
            *(
                expr(f"approx_top_k_accumulate({name}, {max_tracked})").alias(name)
                for name in columns
            ),
        )
    )
    merged = (
        partial_sketches.unpivot("row_count", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    return (
        merged.selectExpr(
            "column_name",
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {round(2 / threshold)}))",
        )
        .where(col("count") >= 0.75 * threshold * col("row_count"))
        .select(
            "column_name",
            col("item").alias("id_value"),
            col("count").alias("row_estimate"),
        )
    )
