"""Predict which buyers will make a repeat purchase."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, lit, when

from starloom.models.fitting import fit_probability, log_scale
from starloom.plans.sales import BUYER_ID, buyer_sales
from starloom.runtime.scratch import materialize

_RECENT_DAYS = (90, 365)


def predict_repeat_purchase(
    raw: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return the repeat-purchase label (``came_back``) and probability (``chance``) for buyers seen before ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known by the cutoff.
    """
    daily_purchases = materialize(
        buyer_sales(raw).groupBy(BUYER_ID, "sale_date").agg(count("*").alias("items"))
    )
    train = materialize(
        _build_buyer_features(
            daily_purchases, cutoff - timedelta(horizon_days), horizon_days
        )
    )
    features = [
        log_scale(name) for name in train.columns if name not in (BUYER_ID, "came_back")
    ]
    probability = fit_probability(train, features, "came_back")
    return _build_buyer_features(daily_purchases, cutoff, horizon_days).select(
        BUYER_ID, "came_back", probability.alias("chance")
    )


def _build_buyer_features(
    daily_purchases: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build buyer features from sales before ``as_of_date``, labelled by whether a purchase follows within the horizon."""
    age_days = datediff(lit(as_of_date), "sale_date")
    days_since_purchase = when(age_days > 0, age_days)
    buyers = daily_purchases.groupBy(BUYER_ID).agg(
        bool_or(age_days.between(1 - horizon_days, 0)).alias("came_back"),
        F.min(days_since_purchase).alias("days_since_last"),
        F.max(days_since_purchase).alias("days_since_first"),
        count(days_since_purchase).alias("visits"),
        F.sum(when(age_days > 0, col("items"))).alias("items"),
        *(
            count_if(days_since_purchase <= days).alias(f"visits_{days}d")
            for days in _RECENT_DAYS
        ),
    )
    return buyers.where("visits > 0")
