"""Forecast daily demand per category using exponential smoothing with day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    least,
    lit,
    percentile,
    sequence,
    try_divide,
    zeroifnull,
)

from starloom.functions.money import total
from starloom.operators.joins import join_null_safe
from starloom.plans.sales import dated_sales, with_category
from starloom.runtime.scratch import materialize

# Exponential decay half-lives in days: short for the current level, long for a category's share.
_LEVEL_HALF_LIFE, _SHARE_HALF_LIFE = 14, 120
# Expected item count above which a category's own recent sales outweigh its long-run share.
_CREDIBLE_ITEMS = 500
# Daily sales above this multiple of the centred rolling median are treated as promotions and capped.
_PEAK_FACTOR = 2.0


def forecast_demand(raw: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Return the actual ``items`` and the ``forecast`` per day from ``start``, for each category with earlier sales.

    Small categories are too sparse to estimate a level or weekly seasonality, so they rely on shop-wide estimates.
    """
    by_day = with_category(dated_sales(raw), raw).groupBy("category", "sale_date")
    counts = materialize(by_day.agg(count("*").alias("items")))
    history = counts.where(col("sale_date") < start)
    calendar = materialize(_build_shop_calendar(history, start))

    def decayed_sum(value: Column, half_life: int) -> Column:
        return total(value * F.pow(0.5, datediff(lit(start), "sale_date") / half_life))

    capped = col("items") * col("damping")
    shop_recent, shop_long_run, effective_days = calendar.agg(
        decayed_sum(capped, _LEVEL_HALF_LIFE),
        decayed_sum(capped, _SHARE_HALF_LIFE),
        decayed_sum(col("rhythm"), _LEVEL_HALF_LIFE),
    ).first()
    expected = decayed_sum(capped, _SHARE_HALF_LIFE) * (
        shop_recent / (shop_long_run or 1)
    )
    credibility = expected / (expected + _CREDIBLE_ITEMS)
    level = (
        credibility * decayed_sum(capped, _LEVEL_HALF_LIFE)
        + (1 - credibility) * expected
    ) / (effective_days or 1)
    levels = (
        history.join(calendar.drop("items"), "sale_date")
        .groupBy("category")
        .agg(level.alias("level"))
    )

    horizon = explode(sequence(lit(start), lit(start + timedelta(horizon_days - 1))))
    future = levels.withColumn("sale_date", horizon).withColumn(
        "weekday", dayofweek("sale_date")
    )
    with_seasonality = future.join(
        calendar.select("weekday", "rhythm").distinct(), "weekday", "left"
    )
    return join_null_safe(
        with_seasonality, counts, ["category", "sale_date"], "left"
    ).select(
        "category",
        "sale_date",
        zeroifnull("items").alias("items"),
        (col("level") * coalesce("rhythm", lit(1.0))).alias("forecast"),
    )


def _build_shop_calendar(history: DataFrame, start: date) -> DataFrame:
    """Return shop-wide items, the peak ``damping`` factor and the seasonal index (``rhythm``) per day before ``start``.

    The windows run over one row per day, so their size is bounded by the date range.
    """
    date_spine = history.agg(
        explode(sequence(F.min("sale_date"), lit(start - timedelta(1)))).alias(
            "sale_date"
        )
    )
    daily = (
        date_spine.join(history, "sale_date", "left")
        .groupBy("sale_date")
        .agg(total("items").alias("items"))
    )
    cap = _PEAK_FACTOR * (
        1
        + percentile("items", 0.5).over(
            Window.orderBy("sale_date").rowsBetween(-14, 14)
        )
    )
    capped = daily.withColumns(
        {"ordinary": least("items", cap), "weekday": dayofweek("sale_date")}
    )
    weekday_mean, overall_mean = (
        avg("ordinary").over(Window.partitionBy(*keys)) for keys in (["weekday"], [])
    )
    return capped.select(
        "sale_date",
        "weekday",
        "items",
        try_divide("ordinary", "items").alias("damping"),
        (weekday_mean / overall_mean).alias("rhythm"),
    )
