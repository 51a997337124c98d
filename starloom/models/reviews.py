"""Predict at purchase time which orders will get a low review score."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    log,
    pmod,
    rint,
    when,
    xxhash64,
)

from starloom.functions.text import is_non_empty
from starloom.models.fitting import fit_probability, log_scale
from starloom.models.shipping import shipping_km
from starloom.operators.joins import lookup, pair_key
from starloom.plans.sales import LOW_SCORE, dated_sales
from starloom.runtime.scratch import materialize

_FOLDS = 5
# Pseudo-count of orders for smoothing each seller's statistics towards the global mean.
_PRIOR_ORDERS = 8


def predict_review_risk(raw: DataFrame, cutoff: date) -> DataFrame:
    """Return the low-review label (``is_low``) and predicted ``risk`` for each order on or after ``cutoff``.

    Uses logistic regression on shipping distance, order size and seller history.
    """
    shipments = materialize(
        dated_sales(raw)
        .where(is_non_empty("order_id"))
        .groupBy("order_id", "seller_id")
        .agg(
            F.min("sale_date").alias("sale_date"),
            F.min("review_score").alias("score"),
            F.count("*").alias("items"),
            rint(F.max(shipping_km())).alias("km"),
        )
    )
    orders = shipments.groupBy("order_id").agg(
        (F.min("sale_date") < cutoff).alias("is_past"),
        (F.min("score") <= LOW_SCORE).alias("is_low"),
    )
    fold = when(col("is_past"), pmod(xxhash64("order_id"), lit(_FOLDS))).otherwise(
        _FOLDS
    )
    labelled = materialize(
        lookup(
            shipments, orders.where("NOT is_past OR is_low IS NOT NULL"), "order_id"
        ).select(
            "order_id",
            "seller_id",
            "items",
            "km",
            "is_past",
            "is_low",
            fold.cast("string").alias("fold"),
        )
    )
    examples = materialize(
        _with_seller_features(labelled)
        .groupBy("order_id", "is_past", "is_low")
        .agg(
            F.sum("items").alias("items"),
            F.count("*").alias("sellers"),
            *(avg(name).alias(name) for name in ("km", "seller_km", "seller_odds")),
            F.max("km").alias("longest_km"),
        )
    )
    features = [
        *(col(name) / 1000 for name in ("km", "longest_km", "seller_km")),
        *(log_scale(name) for name in ("items", "sellers")),
        (col("items") > 1).cast("double"),
        col("seller_odds"),
    ]
    risk = fit_probability(examples.where("is_past"), features, "is_low")
    return examples.where("NOT is_past").select(
        "order_id", "is_low", risk.alias("risk")
    )


def _with_seller_features(shipments: DataFrame) -> DataFrame:
    """Add the smoothed log odds of a low review and the mean shipping distance of the seller's past orders.

    Features are computed out-of-fold to prevent target leakage. Orders on or after the cutoff form a separate
    fold whose labels are unused, and their features draw on all past orders.
    """
    train = shipments.where("is_past")
    count, low_count, mean_km = train.agg(
        F.count("*"), count_if("is_low"), avg("km")
    ).first()
    prior_rate = (low_count + 1) / (count + 2)
    prior_km = round(mean_km or 0)
    imputed = shipments.fillna(prior_km, ["km"]).withColumn(
        "record", pair_key("seller_id", "fold")
    )

    fold_stats = imputed.groupBy("seller_id", "record").agg(
        count_if("is_past").alias("orders"),
        count_if(col("is_past") & col("is_low")).alias("low"),
        F.sum(col("is_past").cast("int") * col("km")).alias("km"),
    )

    def out_of_fold_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("seller_id")) - col(name)

    def smoothed_mean(name: str, prior_mean: float) -> Column:
        return (out_of_fold_sum(name) + _PRIOR_ORDERS * prior_mean) / (
            out_of_fold_sum("orders") + _PRIOR_ORDERS
        )

    rate = smoothed_mean("low", prior_rate)
    seller_features = fold_stats.select(
        "record",
        log(rate / (1 - rate)).alias("seller_odds"),
        smoothed_mean("km", prior_km).alias("seller_km"),
    )
    return lookup(imputed, seller_features, "record")
