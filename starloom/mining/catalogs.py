"""Find sellers with similar product catalogs using an exact set similarity join.

Candidates come from prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008). With catalogs sorted rarest product first, two similar catalogs must share a product in their
prefixes. A product that every seller offers sorts last, so it does not make every pair of sellers a candidate.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from starloom.operators.joins import lookup, pair_key, tiled_join
from starloom.operators.ordering import OrderedGroups, group_size, position
from starloom.plans.sales import sales
from starloom.runtime.scratch import materialize


def find_similar_catalogs(
    raw: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all pairs of sellers whose product sets have a Jaccard similarity of at least ``threshold``."""
    offers = _get_multi_seller_offers(raw)
    candidates = materialize(_find_candidate_pairs(offers, threshold))
    probes = tiled_join(
        candidates,
        offers.select(col("seller_id").alias("smaller"), "product_id"),
        "smaller",
    )
    offer_keys = offers.select(pair_key("seller_id", "product_id").alias("offer"))
    overlaps = (
        lookup(
            probes.withColumn("offer", pair_key("larger", "product_id")),
            offer_keys,
            "offer",
            "semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_products"))
    )
    union_size = col("smaller_size") + col("larger_size") - col("shared_products")
    return overlaps.where(
        _meets_threshold(col("shared_products"), threshold, union_size)
    ).select(
        least("smaller", "larger").alias("seller_a"),
        greatest("smaller", "larger").alias("seller_b"),
        "shared_products",
        (col("shared_products") / union_size).alias("similarity"),
    )


def _get_multi_seller_offers(raw: DataFrame) -> DataFrame:
    """Return offers of multi-seller products, with their rarity rank in the catalog (``place``) and its ``size``."""
    offers = materialize(sales(raw).select("seller_id", "product_id").distinct())
    with_seller_counts = lookup(
        offers,
        offers.groupBy("product_id").agg(F.count("*").alias("sellers")),
        "product_id",
    )
    ordered = OrderedGroups.sort_many(
        with_seller_counts, ["seller_id"], ["sellers", "product_id"]
    )
    return materialize(
        ordered.with_measures(place=position(), size=group_size())
        .rows()
        .where("sellers > 1")
    )


def _find_candidate_pairs(offers: DataFrame, threshold: Fraction) -> DataFrame:
    def get_prefix(side: str, min_overlap: Fraction) -> DataFrame:
        """Return each catalog's prefix: the positions where enough products remain to reach ``min_overlap``."""
        n_remaining = col("size") - col("place") + 1
        prefix = offers.where(_meets_threshold(n_remaining, min_overlap, col("size")))
        return prefix.select("product_id", "seller_id", "size").toDF(
            "product_id", side, f"{side}_size"
        )

    return (
        tiled_join(
            get_prefix("smaller", 2 * threshold / (1 + threshold)),
            get_prefix("larger", threshold),
            "product_id",
        )
        .where(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .where(_meets_threshold(col("smaller_size"), threshold, col("larger_size")))
        .drop("product_id")
        .distinct()
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator
