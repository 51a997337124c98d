"""PageRank on the product co-purchase graph, without materializing its edges.

A basket of n products implies n(n - 1) edges. Scores are propagated through baskets instead: contributions are
summed per basket, and each product receives that sum minus its own. Each iteration costs one row per item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from starloom.mining.baskets import filter_multi_item_baskets, get_basket_items
from starloom.operators.joins import (
    lookup,
    lookup_all,
    pair_key,
    prepare_bucketed_join,
    tiled_join,
)
from starloom.operators.relational import union_all
from starloom.runtime.scratch import materialize

# Maximum basket size for enumerating neighbour pairs. Neighbours in larger baskets are counted in bulk.
SMALL_BASKET = 200

_ITERATIONS_PER_CHECKPOINT = 5


def rank_by_copurchase(
    raw: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each co-purchased product's ``neighbours`` count and PageRank ``score``, weighting edges by order count."""
    items = filter_multi_item_baskets(get_basket_items(raw))
    return _count_neighbours(items).join(
        _page_rank(items, iterations, damping), "product_id"
    )


def _page_rank(items: DataFrame, iterations: int, damping: float) -> DataFrame:
    # Use numeric ids, since every iteration sorts and shuffles them. Materialize to keep the generated ids stable.
    products = materialize(
        items.groupBy("product_id")
        .agg((1 / F.sum(col("size") - 1)).alias("pays"), count("*").alias("baskets"))
        .withColumn("node", monotonically_increasing_id())
    )
    baskets = materialize(
        items.select("order_id")
        .distinct()
        .withColumn("pool", monotonically_increasing_id())
    )
    indexed_items = lookup_all(items, {"product_id": products, "order_id": baskets})
    # Add a negatively weighted synthetic basket per product to cancel its contribution to its own score.
    self_corrections = products.selectExpr(
        "node", "-1 - node AS pool", "pays", "-baskets AS draws"
    )
    edges = materialize(
        union_all(
            [
                indexed_items.selectExpr("node", "pool", "pays", "1 AS draws"),
                self_corrections,
            ]
        )
    )
    join_on_node = prepare_bucketed_join(edges, "node")
    join_on_basket = prepare_bucketed_join(edges, "pool")

    uniform_score = 1 / max(products.count(), 1)
    basket_total = F.sum(col("score") * col("pays")).alias("paid")
    next_score = (
        (1 - damping) * uniform_score + damping * F.sum(col("paid") * col("draws"))
    ).alias("score")
    scores = products.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        basket_totals = join_on_node(scores).groupBy("pool").agg(basket_total)
        scores = join_on_basket(basket_totals).groupBy("node").agg(next_score)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.join(products, "node").select("product_id", "score")


def _count_neighbours(items: DataFrame) -> DataFrame:
    """Return the exact number of distinct products that share a basket with each product.

    Products in the same set of large baskets share a signature (``circle``), and those baskets' products are
    counted once per signature. Neighbours from small baskets are added unless already counted.
    """
    small_items = items.where(col("size") <= SMALL_BASKET).select(
        "order_id", "product_id"
    )
    large_items = items.where(col("size") > SMALL_BASKET).select(
        "order_id", "product_id"
    )
    pairs = small_items.join(
        small_items.toDF("order_id", "neighbour"), "order_id"
    ).where("product_id <> neighbour")
    small_neighbours = pairs.select("product_id", "neighbour").distinct()
    if large_items.isEmpty():
        return small_neighbours.groupBy("product_id").agg(
            count("*").alias("neighbours")
        )

    # Two sums of 64-bit hashes give an order-independent signature for a set of baskets without collecting it.
    digests = (
        F.sum(xxhash64(lit(seed), "order_id").cast("decimal(28)")) for seed in range(2)
    )
    signatures = materialize(
        large_items.groupBy("product_id").agg(concat_ws(" ", *digests).alias("circle"))
    )
    signature_baskets = materialize(
        lookup(large_items, signatures, "product_id")
        .select("circle", "order_id")
        .distinct()
    )
    basket_products = tiled_join(
        signature_baskets, large_items.toDF("order_id", "neighbour"), "order_id"
    )
    large_neighbours = materialize(
        basket_products.select("circle", "neighbour").distinct()
    )

    large_counts = lookup(
        signatures,
        large_neighbours.groupBy("circle").agg((count("*") - 1).alias("count")),
        "circle",
    )
    join_key = pair_key(coalesce("circle", lit("")), "neighbour").alias("tie")
    keyed_pairs = lookup(small_neighbours, signatures, "product_id", "left").select(
        "product_id", join_key
    )
    small_only_counts = (
        lookup(keyed_pairs, large_neighbours.select(join_key), "tie", "anti")
        .groupBy("product_id")
        .count()
    )
    return (
        union_all([large_counts, small_only_counts])
        .groupBy("product_id")
        .agg(F.sum("count").alias("neighbours"))
    )
