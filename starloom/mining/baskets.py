"""Market basket analysis. A basket is the set of products in one order, and may be of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct, when

from starloom.operators.joins import lookup, lookup_all, pair_key, tiled_join
from starloom.plans.sales import order_sales
from starloom.runtime.scratch import materialize


def get_basket_items(raw: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of ``order_id`` and ``product_id`` in the sales."""
    return materialize(order_sales(raw).select("order_id", "product_id").distinct())


def filter_multi_item_baskets(items: DataFrame) -> DataFrame:
    """Materialize the items of baskets with more than one product, each with its basket's ``size``."""
    basket_sizes = items.groupBy("order_id").agg(count("*").alias("size"))
    return materialize(lookup(items, basket_sizes.where("size > 1"), "order_id"))


def find_product_pairs(raw: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, with lift and confidence in both directions."""
    items = get_basket_items(raw)
    order_counts = items.groupBy("product_id").count()
    pairs = lookup_all(
        _find_frequent_pairs(filter_multi_item_baskets(items)),
        {
            f"product_{side}": order_counts.toDF(f"product_{side}", f"{side}_orders")
            for side in "ab"
        },
    )
    n_baskets = items.agg(count_distinct("order_id")).scalar()
    both_orders = col("both_orders")
    a_orders = col("a_orders")
    b_orders = col("b_orders")
    return pairs.select(
        "product_a",
        "product_b",
        both_orders,
        a_orders,
        b_orders,
        (both_orders / a_orders).alias("confidence_ab"),
        (both_orders / b_orders).alias("confidence_ba"),
        (both_orders / a_orders * n_baskets / b_orders).alias("lift"),
    )


def _find_frequent_pairs(items: DataFrame) -> DataFrame:
    """Find the pairs in two or more baskets, with exact ``both_orders`` counts, using prefix filtering.

    If a pair shares two baskets, the smaller one cannot be either product's largest. Candidate generation can
    therefore skip each product's largest basket, so a single huge basket generates no candidates. This misses at most
    one shared basket, the smaller of the two products' largest baskets, which is checked with a lookup.
    """
    largest_baskets = items.groupBy("product_id").agg(
        F.max(struct("size", "order_id")).alias("largest")
    )
    prefix = materialize(
        lookup(items, largest_baskets, "product_id").where(
            "order_id <> largest.order_id"
        )
    )
    left, right = (
        prefix.select("order_id", "product_id", "largest").toDF(
            "order_id", f"product_{side}", f"largest_{side}"
        )
        for side in "ab"
    )
    probe_key = when(
        col("largest_a") <= col("largest_b"),
        pair_key("largest_a.order_id", "product_b"),
    ).otherwise(pair_key("largest_b.order_id", "product_a"))
    candidates = (
        tiled_join(left, right, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b", probe_key.alias("item"))
        .count()
    )
    item_keys = items.select(
        pair_key("order_id", "product_id").alias("item"), lit(1).alias("found")
    )
    counts = lookup(candidates, item_keys, "item", "left").withColumn(
        "both_orders", expr("count + nvl(found, 0)")
    )
    return counts.where("both_orders >= 2").select(
        "product_a", "product_b", "both_orders"
    )
