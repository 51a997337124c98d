"""Entry points that run the mining jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.mining.baskets import find_product_pairs
from starloom.mining.catalogs import find_similar_catalogs
from starloom.mining.category_sets import find_frequent_itemsets
from starloom.mining.centrality import rank_by_copurchase
from starloom.mining.identity import resolve_identities
from starloom.mining.sampling import sample_orders, summarize_sampled_orders
from starloom.mining.sketches import (
    buyer_sketches,
    estimate_distinct_buyers,
    find_heavy_hitters,
    estimate_price_quantiles,
)
from starloom.sources.inputs import raw_orders
from starloom.sources.warehouse import Warehouse


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that are bought together, with confidence and lift."""
    return find_product_pairs(raw_orders(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in the co-purchase graph."""
    return rank_by_copurchase(raw_orders(spark, data_dir))


def similar_seller_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of sellers that sell nearly the same products."""
    return find_similar_catalogs(raw_orders(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are linked transitively by shared person ids."""
    return resolve_identities(raw_orders(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories purchased by the same buyer."""
    return find_frequent_itemsets(raw_orders(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per state and month, then merge them to estimate distinct buyers per period."""
    sketches = buyer_sketches(raw_orders(spark, data_dir))
    return estimate_distinct_buyers(
        Warehouse.scratch(spark).overwrite("buyer_sketches", sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 prices for each category."""
    return estimate_price_quantiles(raw_orders(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: ids that appear in a large fraction of the extract's rows."""
    return find_heavy_hitters(raw_orders(spark, data_dir))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales for a deterministic 10% sample of each month's orders and return per-order totals."""
    sample = sample_orders(raw_orders(spark, data_dir))
    return summarize_sampled_orders(
        Warehouse.scratch(spark).overwrite("sampled_sales", sample)
    )
