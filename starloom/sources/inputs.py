"""Readers for the Parquet input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import EXTRACT_LINES, ORDER_FEED, RAW_ORDERS


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current full extract, one row per item sold."""
    return spark.read.schema(RAW_ORDERS).parquet(f"{data_dir}/raw_orders.parquet")


def prior_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an earlier full extract, representing the previous state of the warehouse."""
    return spark.read.schema(RAW_ORDERS).parquet(f"{data_dir}/prior_orders.parquet")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an unparsed full extract, one row per line of each source file."""
    return spark.read.schema(EXTRACT_LINES).parquet(f"{data_dir}/extract_lines.parquet")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order item messages. Rows with the same ``order_id`` and ``sent_at`` form one version of an order."""
    return spark.read.schema(ORDER_FEED).parquet(f"{data_dir}/order_feed.parquet")
