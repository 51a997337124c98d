"""Reporting queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import buyers, geography, products, sellers, subtotals, trends
from starloom.sources.inputs import raw_orders


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, quarter and year, with a grand total."""
    return subtotals.build_calendar_rollup(raw_orders(spark, data_dir))


def category_state_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over product category and customer state, with all subtotals."""
    return subtotals.build_category_state_cube(raw_orders(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with seven-day rolling and cumulative totals."""
    return trends.compute_daily_revenue(raw_orders(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose sales volume is anomalous for their weekday."""
    return trends.detect_volume_anomalies(raw_orders(spark, data_dir))


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers over trailing 1-, 7- and 30-day windows for each day."""
    return trends.active_buyers(raw_orders(spark, data_dir))


def seller_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned sellers per month."""
    return trends.compute_seller_churn(raw_orders(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand by weekday and hour."""
    return trends.compute_hourly_demand(raw_orders(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return products.compute_category_growth(raw_orders(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each category."""
    return products.get_top_products(raw_orders(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C."""
    return products.classify_products_abc(raw_orders(spark, data_dir))


def category_review_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's orders by review score."""
    return products.compute_review_distribution(raw_orders(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's sales volume, reach and reviews."""
    return sellers.build_seller_scorecards(raw_orders(spark, data_dir))


def seller_move_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue that the star schema attributes to a state other than the seller's at the time of sale."""
    return sellers.compare_historical_and_current_states(raw_orders(spark, data_dir))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return buyers.compute_rfm_scores(raw_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new buyers."""
    return buyers.compute_cohort_retention(raw_orders(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's orders and measure the days between them."""
    return buyers.compute_purchase_intervals(raw_orders(spark, data_dir))


def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and freight by seller state and customer state."""
    return geography.compute_trade_flows(raw_orders(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight and review scores by seller-to-customer distance."""
    return geography.summarize_freight_by_distance(raw_orders(spark, data_dir))


def nearest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest seller within 50 km."""
    return geography.find_nearest_sellers(raw_orders(spark, data_dir))
