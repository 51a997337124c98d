"""Mine frequent itemsets from the categories each buyer has purchased from, using parallel FP-growth."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size, sort_array

from starloom.functions.text import is_non_empty
from starloom.plans.sales import BUYER_ID, sales, with_category
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions


def find_frequent_itemsets(
    raw: DataFrame, min_buyers: int = 5, support_denominator: int = 200
) -> DataFrame:
    """Find category sets shared by at least ``min_buyers`` buyers, with support >= ``1 / support_denominator``."""
    purchases = with_category(sales(raw).where(is_non_empty(BUYER_ID)), raw).where(
        is_non_empty("category")
    )
    # Each buyer's set is bounded by the number of categories, regardless of purchase volume.
    buyers = materialize(
        purchases.groupBy(BUYER_ID)
        .agg(collect_set("category").alias("items"))
        .drop(BUYER_ID)
    )
    n_buyers = buyers.count()
    min_count = max(min_buyers, -(-n_buyers // support_denominator))
    # FPGrowth converts minSupport back to a count by rounding up; subtracting 0.5 makes that exact.
    min_support = min(1.0, (min_count - 0.5) / max(n_buyers, 1))
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(raw.sparkSession)
    )
    return (
        fp_growth.fit(buyers)
        .freqItemsets.where(col("freq") >= min_count)
        .select(
            sort_array("items").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("buyers"),
            (col("freq") / n_buyers).alias("support"),
        )
    )
