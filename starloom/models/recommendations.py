"""Recommend products that are popular in the categories a buyer buys from.

A product's score for a buyer is its share of category demand times the buyer's purchases in that category,
plus a prior proportional to its share of total demand. Popularity rankings (``shelf``) are computed once per
category and once globally. Scores decrease with rank, so a buyer's best products are among the top unpurchased
ones in their rankings, which avoids a cross join of buyers with the catalog.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from starloom.operators.joins import lookup, pair_key
from starloom.operators.ordering import OrderedGroups, group_sum, position
from starloom.operators.relational import top_per_group, union_all
from starloom.plans.sales import BUYER_ID, buyer_sales, get_product_categories
from starloom.runtime.scratch import materialize

# Weight of the global popularity prior, as a pseudo-count of the buyer's own purchases.
_PRIOR_PURCHASES = 5
_GLOBAL_SCOPE = "shop"


def recommend(raw: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Return up to ``top_k`` highest-scoring unpurchased products per buyer, using sales before ``cutoff``."""
    history = buyer_sales(raw).where(col("sale_date") < cutoff)
    purchases = materialize(history.select(BUYER_ID, "product_id").distinct())
    rankings = materialize(
        _rank_by_popularity(purchases, get_product_categories(history))
    )
    ranked_purchases = materialize(
        lookup(purchases, rankings.select("product_id", "shelf", "rank"), "product_id")
    )

    score = col("bought") * col("category_share") + _PRIOR_PURCHASES * col(
        "market_share"
    )
    candidates = _generate_candidates(ranked_purchases, rankings, top_k).select(
        BUYER_ID, "product_id", score.alias("score")
    )
    unpurchased = (
        union_all([candidates, purchases.withColumn("is_owned", lit(True))])
        .groupBy(BUYER_ID, "product_id")
        .agg(F.max("score").alias("score"), count("is_owned").alias("owned"))
        .where("owned = 0")
    )
    recommendations = top_per_group(
        unpurchased, [BUYER_ID], [desc("score"), "product_id"], top_k
    )
    return recommendations.select(BUYER_ID, "place", "product_id")


def _rank_by_popularity(purchases: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank products by distinct buyers, returning one row for the category ``rank`` and one for the global ``rank``."""
    category_scope = concat_ws(":", lit("category"), "category")
    demand = (
        purchases.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(categories, "product_id")
    )
    scoped = demand.select(
        "product_id",
        "buyers",
        explode(array(category_scope, lit(_GLOBAL_SCOPE))).alias("shelf"),
    )
    ranked = OrderedGroups.sort(
        scoped, ["shelf"], [desc("buyers"), "product_id"]
    ).with_measures(rank=position(), shelf_buyers=group_sum("buyers"))
    category_share = when(col("shelf") == _GLOBAL_SCOPE, 0).otherwise(
        col("buyers") / col("shelf_buyers")
    )
    market_share = col("buyers") / purchases.count()
    return ranked.rows().select(
        "shelf",
        "rank",
        "product_id",
        category_share.alias("category_share"),
        market_share.alias("market_share"),
    )


def _generate_candidates(
    ranked_purchases: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return candidates that include the first ``top_k`` unpurchased products of each ranking a buyer bought from.

    Each such product is within ``top_k`` ranks of the top or of a product the buyer has already purchased.
    """
    purchase_counts = materialize(
        ranked_purchases.groupBy(BUYER_ID, "shelf").agg(count("*").alias("bought"))
    )
    top_candidates = lookup(
        purchase_counts, materialize(rankings.where(col("rank") <= top_k)), "shelf"
    )

    buyer_scope_key = pair_key(BUYER_ID, "shelf").alias("interest")
    rank_key = pair_key("shelf", col("rank").cast("string"))
    first_rank = greatest("rank", lit(top_k)) + 1
    last_rank = least("rank", "bought") + top_k
    extra_ranks = (
        lookup(
            ranked_purchases.select("*", buyer_scope_key),
            purchase_counts.select(buyer_scope_key, "bought"),
            "interest",
        )
        .where(first_rank <= last_rank)
        .withColumn("rank", explode(sequence(first_rank, last_rank)))
        .select(BUYER_ID, "bought", rank_key.alias("slot"))
    )
    return union_all(
        [
            top_candidates,
            lookup(extra_ranks, rankings.withColumn("slot", rank_key), "slot"),
        ]
    )
