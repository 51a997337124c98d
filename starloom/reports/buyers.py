"""Buyer reports, aggregated across all of each buyer's accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    months_between,
    trunc,
    unix_date,
)

from starloom.functions.dates import month_key
from starloom.functions.money import cents, total
from starloom.functions.text import empty_as_null, is_non_empty
from starloom.operators.ordering import OrderedGroups, first, position, previous_value
from starloom.operators.quantiles import order_statistics, quantile_position
from starloom.plans.sales import BUYER_ID, buyer_sales
from starloom.runtime.scratch import materialize
from starloom.schemas import TIMESTAMP

_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "orders",
    "m_score": "revenue_cents",
}
_MAX_SCORE = 5


def compute_buyer_totals(sales_df: DataFrame, spend_agg: Column) -> DataFrame:
    """Compute each buyer's ``recency_days``, distinct ``orders`` and ``spend_agg`` from dated sales.

    Recency is measured from the latest sale date in ``sales_df``.
    """
    buyers_df = materialize(
        sales_df.groupBy(BUYER_ID).agg(
            F.max("sale_date").alias("last_date"),
            count_distinct(empty_as_null("order_id")).alias("orders"),
            spend_agg,
        )
    )
    as_of_day = lit(buyers_df.agg(F.max(unix_date("last_date"))).first()[0]).cast("int")
    return buyers_df.select(
        BUYER_ID,
        (as_of_day - unix_date("last_date")).alias("recency_days"),
        *buyers_df.columns[2:],
    )


def compute_rfm_scores(raw_df: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, adding one point per quintile strictly below them.

    At least k/5 of buyers rank lower if and only if a buyer exceeds the value at position ceil(kN/5). Twelve exact
    cut points therefore replace three global rankings, and ties get equal scores.
    """
    buyers_df = compute_buyer_totals(
        buyer_sales(raw_df), total(cents("item_revenue")).alias("revenue_cents")
    )
    metrics_df = buyers_df.selectExpr(
        *(
            f"{metric_expr} AS {score_col}"
            for score_col, metric_expr in _RFM_METRICS.items()
        )
    )
    quintile_positions = {
        f"cut_{k}": quantile_position(k, _MAX_SCORE) for k in range(1, _MAX_SCORE)
    }
    quintiles_df = order_statistics(
        metrics_df.unpivot([], None, "score", "merit"),
        ["score"],
        "merit",
        quintile_positions,
    )
    cut_points = {score_col: points for score_col, *points in quintiles_df.collect()}

    def compute_score(score_col: str) -> Column:
        return sum(
            (
                (expr(_RFM_METRICS[score_col]) > cut).cast("int")
                for cut in cut_points.get(score_col, [])
            ),
            lit(1),
        )

    return buyers_df.withColumns(
        {score_col: compute_score(score_col) for score_col in _RFM_METRICS}
    )


def compute_cohort_retention(raw_df: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts, defined by month of first purchase.

    Sales are pre-aggregated, so each buyer's window partition holds at most one row per month.
    """
    buyer_months_df = (
        buyer_sales(raw_df)
        .groupBy(BUYER_ID, trunc("sale_date", "month").alias("month"))
        .agg(F.sum("item_revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy(BUYER_ID)))
    )
    cohort_activity_df = buyer_months_df.groupBy(
        month_key("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
    ).agg(count("*").alias("active_buyers"), total("revenue").alias("revenue"))
    cohort_size = F.first("active_buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        (col("active_buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_purchase_intervals(raw_df: DataFrame) -> DataFrame:
    """Number each buyer's orders and compute the days since their previous and first orders."""
    orders_df = (
        buyer_sales(raw_df)
        .where(is_non_empty("order_id"))
        .groupBy(BUYER_ID, "order_id")
        .agg(F.min(TIMESTAMP).alias("placed"), F.min("sale_date").alias("order_date"))
    )
    numbered = OrderedGroups.sort_many(
        orders_df, [BUYER_ID], ["placed", "order_id"]
    ).with_measures(
        order_no=position(),
        previous_date=previous_value("order_date"),
        first_date=first("order_date"),
    )
    return numbered.rows().select(
        BUYER_ID,
        "order_id",
        "order_date",
        col("order_no").cast("int"),
        datediff("order_date", "previous_date").alias("days_since_previous"),
        datediff("order_date", "first_date").alias("days_since_first"),
    )
