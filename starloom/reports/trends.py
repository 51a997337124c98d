"""Time series reports.

Sales are pre-aggregated to one row per day or month, either overall or per buyer or seller. All windows in this
module run over those rows, so window partition size is bounded by the date range regardless of data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayofweek,
    desc,
    explode,
    expr,
    greatest,
    hour,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    months_between,
    percentile,
    sequence,
    sqrt,
    struct,
    trunc,
    when,
)

from starloom.functions.dates import month_key, parse_purchase_timestamp
from starloom.functions.money import cents, total
from starloom.functions.text import empty_as_null
from starloom.operators.relational import pushdown_barrier
from starloom.plans.sales import BUYER_ID, buyer_sales, dated_sales, sales


def compute_daily_revenue(raw_df: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative revenue for every day from the first sale to the last."""
    daily_df = (
        dated_sales(raw_df)
        .groupBy("sale_date")
        .agg(
            count("*").alias("items"),
            total(cents("item_revenue")).alias("revenue_cents"),
        )
    )
    date_window = Window.orderBy("sale_date")
    return _fill_date_gaps(daily_df, "sale_date", "DAY").withColumns(
        {
            "week_cents": F.sum("revenue_cents").over(date_window.rowsBetween(-6, 0)),
            "running_cents": F.sum("revenue_cents").over(date_window),
        }
    )


def detect_volume_anomalies(raw_df: DataFrame, weeks: int = 4) -> DataFrame:
    """Return days with abnormal sales volume, such as from a missing or duplicated extract, or a promotion.

    The baseline ``usual_items`` is the median for the same weekday over ``weeks`` weeks on either side. A day is
    flagged if it deviates by more than both ``baseline / 2`` and ``4 * sqrt(baseline + 1)``, which is unlikely
    to be random noise.
    """
    daily_df = _fill_date_gaps(
        dated_sales(raw_df).groupBy("sale_date").agg(count("*").alias("items")),
        "sale_date",
        "DAY",
    )
    weekday_window = (
        Window.partitionBy(dayofweek("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-weeks, weeks)
    )
    items = col("items")
    baseline = col("usual_items")
    return (
        daily_df.withColumn(
            "usual_items", percentile("items", 0.5).over(weekday_window)
        )
        .where(F.abs(items - baseline) > greatest(baseline / 2, 4 * sqrt(baseline + 1)))
        .withColumn(
            "status",
            when(items == 0, "missing").when(items < baseline, "low").otherwise("high"),
        )
    )


def active_buyers(
    raw_df: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the exact rolling count of distinct buyers per day, for each window length in ``window_days``.

    A buyer is active from a purchase until the window expires or they buy again. A buyer's intervals never overlap,
    so a running sum of +1 at each start and -1 at each end equals the distinct count.
    """
    count_cols = [f"buyers_{days}d" for days in window_days]
    buyer_days_df = buyer_sales(raw_df).select(BUYER_ID, "sale_date").distinct()
    gap_days = datediff(
        lead("sale_date").over(Window.partitionBy(BUYER_ID).orderBy("sale_date")),
        "sale_date",
    )
    capped_gap = least(gap_days, lit(max(window_days))).alias("gap")
    intervals_df = (
        buyer_days_df.select("sale_date", capped_gap)
        .groupBy("sale_date", "gap")
        .count()
    )

    start = struct(col("sale_date").alias("day"), col("count").alias("step"))
    end = struct(
        date_add("sale_date", least("gap", "span")).alias("day"),
        (-col("count")).alias("step"),
    )
    deltas_df = intervals_df.withColumn("span", explode(lit(list(window_days)))).select(
        "span", inline(array(start, end))
    )
    daily_df = deltas_df.groupBy(col("day").alias("sale_date")).agg(
        count_if(col("step") > 0).alias("starts"),
        *(
            total(when(col("span") == days, col("step"))).alias(name)
            for days, name in zip(window_days, count_cols)
        ),
    )
    series_df = _fill_date_gaps(daily_df, "sale_date", "DAY").select(
        "sale_date",
        *(
            F.sum(name).over(Window.orderBy("sale_date")).alias(name)
            for name in count_cols
        ),
        F.sum("starts").over(Window.orderBy(desc("sale_date"))).alias("starts_to_come"),
    )
    return series_df.where("starts_to_come > 0").drop("starts_to_come")


def compute_seller_churn(raw_df: DataFrame) -> DataFrame:
    """Count each month's active sellers (new, retained or returned) and those churned since the previous month."""
    seller_months_df = (
        dated_sales(raw_df)
        .select("seller_id", trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    prev_active_month = lag("month").over(
        Window.partitionBy("seller_id").orderBy("month")
    )
    monthly_df = (
        seller_months_df.withColumn("away", months_between("month", prev_active_month))
        .groupBy("month")
        .agg(
            count("*").alias("active_sellers"),
            count_if(isnull("away")).alias("new_sellers"),
            count_if(col("away") == 1).alias("retained_sellers"),
            count_if(col("away") > 1).alias("returned_sellers"),
        )
    )
    churned = lag("active_sellers", default=0).over(Window.orderBy("month")) - col(
        "retained_sellers"
    )
    series_df = _fill_date_gaps(monthly_df, "month", "MONTH")
    return series_df.select(
        month_key("month").alias("month_key"),
        *monthly_df.columns[1:],
        churned.alias("lost_sellers"),
    )


def compute_hourly_demand(raw_df: DataFrame) -> DataFrame:
    """Aggregate items, orders and revenue for all 168 hours of the week, ignoring sales without an exact timestamp."""
    sales_df = (
        sales(raw_df)
        .withColumn("time", pushdown_barrier(parse_purchase_timestamp()))
        .where(isnotnull("time"))
    )
    hourly_df = sales_df.groupBy(
        dayofweek("time").alias("day_of_week"), hour("time").alias("hour_of_day")
    ).agg(
        count("*").alias("items"),
        count_distinct(empty_as_null("order_id")).alias("orders"),
        F.sum("item_revenue").alias("revenue"),
    )
    hour_range_df = raw_df.sparkSession.range(7 * 24, numPartitions=1)
    hour_spine_df = hour_range_df.selectExpr(
        "int(id div 24 + 1) AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    return hour_spine_df.join(hourly_df, hour_spine_df.columns, "left").fillna(0)


def _fill_date_gaps(df: DataFrame, date_col: str, unit: str) -> DataFrame:
    """Add the missing days or months between the first and last date, with 0 in all other columns."""
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = coalesce(
        (lead(date_col).over(Window.orderBy(date_col)) - step).cast("date"),
        col(date_col),
    )
    filled_df = df.withColumn("until", gap_end).withColumn(
        "each", explode(sequence(date_col, "until", step))
    )
    is_original = col("each") == col(date_col)
    metrics = [
        when(is_original, col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name != date_col
    ]
    return filled_df.select(col("each").alias(date_col), *metrics)
