"""Entry points that run the models on the tables in a data directory. Default dates leave a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models.categories import suggest_categories
from starloom.models.clusters import cluster_delivery_zones, segment_buyers
from starloom.models.demand import forecast_demand
from starloom.models.freight import predict_freight
from starloom.models.recommendations import recommend
from starloom.models.returning_buyers import predict_repeat_purchase
from starloom.models.reviews import predict_review_risk
from starloom.sources.inputs import raw_orders


def low_review_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the risk of a low review for each order on or after ``cutoff``, using purchase-time features."""
    return predict_review_risk(raw_orders(spark, data_dir), cutoff)


def freight_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict freight cost from distance, product and price for each sale on or after ``cutoff``."""
    return predict_freight(raw_orders(spark, data_dir), cutoff)


def missing_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for unclassified and held-out products."""
    return suggest_categories(raw_orders(spark, data_dir))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within 90 days."""
    return predict_repeat_purchase(raw_orders(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend ten new products to every buyer."""
    return recommend(raw_orders(spark, data_dir), cutoff)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers into five segments by recency, frequency and spend."""
    return segment_buyers(raw_orders(spark, data_dir))


def delivery_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the delivery points into twelve zones, as candidates for depots."""
    return cluster_delivery_zones(raw_orders(spark, data_dir))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast each category's daily demand for four weeks."""
    return forecast_demand(raw_orders(spark, data_dir), start)
