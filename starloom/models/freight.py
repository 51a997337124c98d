"""Predict an item's freight cost from its shipping distance, price and product."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    log,
    rint,
    when,
    zeroifnull,
)

from starloom.models.fitting import clamp, fit_linear, log_scale
from starloom.models.shipping import shipping_km
from starloom.operators.joins import lookup_all
from starloom.plans.sales import dated_sales
from starloom.runtime.scratch import materialize

_CATEGORY = "product_category_name"
# Knots of the piecewise linear distance term, which extends linearly beyond the last knot.
_DISTANCE_KNOTS_KM = (250, 500, 1_000, 2_000, 4_000)
# Smoothing levels from coarsest to finest. Each value is the previous level's weight, as a pseudo-count of sales.
_BULK_PRIORS = {_CATEGORY: 5.0, "product_id": 0.2}
_FREE_SHIPPING_PRIORS = {_CATEGORY: 5.0, "seller_id": 2.0, "product_id": 1.0}


def predict_freight(raw: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_freight`` for each sale on or after ``cutoff``, training on all earlier known charges.

    The prediction is 0 if the free-shipping probability, from product, seller and category history, exceeds 0.5.
    Otherwise it is a baseline from distance and price times a product bulk factor, which is shrunk towards the
    category's for products with few sales. Both parts target the median charge to keep the absolute error low.
    """
    items = materialize(
        dated_sales(raw).select(
            *(
                "order_id",
                "product_id",
                "seller_id",
                _CATEGORY,
                "price",
                "freight_value",
            ),
            (col("sale_date") < cutoff).alias("is_past"),
            shipping_km().alias("km"),
        )
    )
    train = items.where("is_past AND freight_value IS NOT NULL")
    is_free = col("freight_value") <= 0
    distances = [
        *(clamp("km", 0, knot) for knot in _DISTANCE_KNOTS_KM),
        zeroifnull("km"),
    ]
    features = [
        *(km / 1000 for km in distances),
        isnull("km").cast("int"),
        log_scale("price"),
    ]
    log_charge = log(clamp("freight_value", 0.01, 1e15))
    log_baseline = fit_linear(train.where(~is_free), features, log_charge)

    # Round to multiples of 1/4096 so that floating-point sums are exact and order-independent.
    residual = when(~is_free, rint((log_charge - log_baseline) * 4096) / 4096)
    aggs = {
        "excess": F.sum(residual),
        "charged": count(residual),
        "free": count_if(is_free),
        "sales": count("*"),
    }
    stats = materialize(
        train.groupBy(*_FREE_SHIPPING_PRIORS).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
    )
    totals = {
        key: stats.groupBy(key).agg(
            *(F.sum(name).alias(f"{key}_{name}") for name in aggs)
        )
        for key in _FREE_SHIPPING_PRIORS
    }
    global_free_rate = stats.agg(F.sum("free") / F.sum("sales")).first()[0] or 0.0
    ships_free = (
        _smoothed_mean("free", "sales", global_free_rate, _FREE_SHIPPING_PRIORS) > 0.5
    )
    prediction = when(ships_free, 0.0).otherwise(
        exp(log_baseline + _smoothed_mean("excess", "charged", 0.0, _BULK_PRIORS))
    )
    return lookup_all(items.where("NOT is_past"), totals, "left").select(
        "order_id",
        "product_id",
        "seller_id",
        "freight_value",
        prediction.alias("predicted_freight"),
    )


def _smoothed_mean(
    sum_suffix: str, count_suffix: str, global_mean: float, priors: Mapping[str, float]
) -> Column:
    """Compute a hierarchically smoothed mean, shrinking each key's mean towards the previous level's estimate."""
    mean = lit(global_mean)
    for key, weight in priors.items():
        mean = (zeroifnull(f"{key}_{sum_suffix}") + weight * mean) / (
            zeroifnull(f"{key}_{count_suffix}") + weight
        )
    return mean
