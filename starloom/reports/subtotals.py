"""Sales totals at several grains in one report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    month,
    quarter,
    trunc,
    when,
    year,
)

from starloom.functions.money import sum_amounts
from starloom.functions.text import empty_as_null
from starloom.operators.relational import union_all
from starloom.plans.sales import (
    get_current_attribute,
    dated_sales,
    sales,
    with_category,
)
from starloom.schemas import CUSTOMER


def build_calendar_rollup(raw_df: DataFrame) -> DataFrame:
    """Aggregate items, distinct orders, revenue and freight by month, quarter and year, with a grand total."""
    order_months_df = (
        dated_sales(raw_df)
        .groupBy(
            trunc("sale_date", "month").alias("start"),
            empty_as_null("order_id").alias("orders"),
        )
        .agg(
            count("*").alias("items"),
            F.sum("item_revenue").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
        .withColumns(
            {
                "year": year("start"),
                "quarter": quarter("start"),
                "month": month("start"),
            }
        )
    )
    grains = {
        "month": ["year", "quarter", "month"],
        "quarter": ["year", "quarter"],
        "year": ["year"],
    }
    return _compute_subtotals(
        order_months_df, grains, distinct="orders", sums=["revenue", "freight"]
    )


def build_category_state_cube(raw_df: DataFrame) -> DataFrame:
    """Build a cube of items, distinct customers and revenue over category and customer state.

    Sales are pre-aggregated by customer and category before joining the state, so a large customer cannot skew the join.
    """
    customer_categories_df = (
        with_category(sales(raw_df), raw_df)
        .groupBy("customer_id", "category")
        .agg(count("*").alias("items"), F.sum("item_revenue").alias("revenue"))
        .join(get_current_attribute(raw_df, CUSTOMER, "customer_state"), "customer_id")
        .withColumnRenamed("customer_id", "customers")
    )
    grains = {
        "both": ["category", "customer_state"],
        "category": ["category"],
        "state": ["customer_state"],
    }
    return _compute_subtotals(
        customer_categories_df, grains, distinct="customers", sums=["revenue"]
    )


def _compute_subtotals(
    df: DataFrame, grains: Mapping[str, list[str]], distinct: str, sums: Sequence[str]
) -> DataFrame:
    """Roll up partial aggregates to each of ``grains`` (listed finest first) and to the grain ``total``.

    The ID column named by ``distinct`` gets an exact distinct count at every grain.
    """
    group_cols = next(iter(grains.values()))
    grain_label = lit("total")
    for grain_name, grain_cols in grains.items():
        grouping_id = int(
            "".join("0" if col_name in grain_cols else "1" for col_name in group_cols),
            2,
        )
        grain_label = when(F.grouping_id() == grouping_id, grain_name).otherwise(
            grain_label
        )
    # Grouping sets return no rows for empty input, so add a zero-item placeholder to guarantee a grand total row.
    padded_df = union_all([df, df.sparkSession.range(1).select(lit(0).alias("items"))])
    report_df = padded_df.groupingSets([*grains.values(), []], *group_cols).agg(
        grain_label.alias("grain"),
        F.sum("items").alias("items"),
        count_distinct(distinct).alias(distinct),
        *sum_amounts(*sums),
    )
    return report_df.where("items > 0 OR grain = 'total'").select(
        "grain", *group_cols, "items", distinct, *sums
    )
