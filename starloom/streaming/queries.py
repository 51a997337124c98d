"""Run each streaming job over a full table from a data directory, in two deliveries with a restart in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.refresh import load_tables
from starloom.sources.inputs import extract_lines, order_feed, raw_orders
from starloom.sources.landing import land_lines
from starloom.sources.warehouse import Warehouse
from starloom.streaming.category_sales import DailyCategorySales
from starloom.streaming.feed_health import FeedHealth
from starloom.streaming.ingest import ExtractIngest
from starloom.streaming.order_totals import OrderTotals
from starloom.streaming.replay import replay_files, replay_rows, text_stream
from starloom.streaming.sellers import SellerAddresses
from starloom.streaming.sessions import BuyerSessions
from starloom.streaming.star import StreamingStar


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each extract file exactly once as it lands."""
    write_files = partial(land_lines, extract_lines(spark, data_dir))
    return replay_files(
        ExtractIngest(Warehouse.scratch(spark)),
        write_files,
        partial(text_stream, spark),
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from a stream of raw rows, and return the facts with their surrogate and natural keys."""
    return replay_rows(
        StreamingStar(Warehouse.scratch(spark)), raw_orders(spark, data_dir)
    )


def stream_dim_seller_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each seller's latest address from the feed."""
    return replay_rows(
        SellerAddresses(Warehouse.scratch(spark)), order_feed(spark, data_dir)
    )


def stream_daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales per category from the feed, using product categories from the full extract."""
    warehouse = Warehouse.scratch(spark)
    load_tables(warehouse, raw_orders(spark, data_dir), ["dim_product"])
    return replay_rows(DailyCategorySales(warehouse), order_feed(spark, data_dir))


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the totals for each order's latest version from the feed."""
    return replay_rows(
        OrderTotals(Warehouse.scratch(spark)), order_feed(spark, data_dir)
    )


def stream_buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed's purchases by buyer."""
    return replay_rows(
        BuyerSessions(Warehouse.scratch(spark)), order_feed(spark, data_dir)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's deliveries, distinct messages and data quality issues by hour."""
    return replay_rows(
        FeedHealth(Warehouse.scratch(spark)), order_feed(spark, data_dir)
    )
