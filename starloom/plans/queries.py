"""End-to-end loads over the tables in a data directory, each using its own scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.operators.relational import union_all
from starloom.plans.checks import describe_star, summarize_tables, row_counts
from starloom.plans.drill import simulate_restart
from starloom.plans.erasure import (
    STORED_EXTRACT,
    erase_dormant_pii,
    build_erasure_report,
)
from starloom.plans.monthly import load_monthly_sales, compute_monthly_totals
from starloom.plans.nightly import load_in_place, run_nightly_load
from starloom.plans.order_merge import MergedStar
from starloom.plans.orders import allocate_payments, build_order_headers
from starloom.plans.refresh import (
    ensure_star,
    load_tables,
    read_star,
    rebuild_star,
    reset_star,
)
from starloom.plans.releases import StarReleases
from starloom.plans.seller_history import (
    join_seller_address_as_of,
    build_seller_history,
)
from starloom.plans.stable_dimensions import StableKeyDimension
from starloom.plans.star import KEYS_AND_IDS, denormalize_sales, select_from_star
from starloom.quality.integrity import compare_with_extract
from starloom.runtime.scratch import materialize
from starloom.schemas import CUSTOMER, MEASURES, STAR_TABLES
from starloom.sources.inputs import extract_lines, order_feed, prior_orders, raw_orders
from starloom.sources.landing import land_in_scratch
from starloom.sources.raw_table import RAW_TABLE
from starloom.sources.warehouse import Warehouse


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the distinct purchase dates."""
    return _load_and_read_table(spark, data_dir, "dim_date")


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer account's latest attributes with a dense surrogate key."""
    return _load_and_read_table(spark, data_dir, "dim_customer")


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each product's latest category names with a dense surrogate key."""
    return _load_and_read_table(spark, data_dir, "dim_product")


def load_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each seller's latest address with a dense surrogate key."""
    return _load_and_read_table(spark, data_dir, "dim_seller")


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table and the three dimensions whose surrogate keys it references."""
    return _load_and_read_table(spark, data_dir, "fact_sales")


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five star tables without the landing steps, and return their row counts."""
    return rebuild_star(Warehouse.scratch(spark), raw_orders(spark, data_dir))


def refresh_star_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior extract, simulate restarting an interrupted refresh, and return the facts with natural IDs."""
    warehouse = Warehouse.scratch(spark)
    rebuild_star(warehouse, prior_orders(spark, data_dir))
    simulate_restart(warehouse, raw_orders(spark, data_dir), stop_after="dim_customer")
    return select_from_star(
        read_star(warehouse), ["order_id", "date_key", *KEYS_AND_IDS, "item_revenue"]
    )


def nightly_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job on the source files, and return the stored fact table."""
    return _build_nightly_warehouse(spark, data_dir).read("fact_sales")


def load_extract_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the source files in place, and return row counts for the raw and star tables."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = land_in_scratch(extract_lines(spark, data_dir))
    load_in_place(spark, landing_dir, warehouse.database, warehouse.location)
    return row_counts(warehouse, [RAW_TABLE, *STAR_TABLES])


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job, and list all resulting tables in the database with their sizes."""
    return summarize_tables(_build_nightly_warehouse(spark, data_dir))


def ensure_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only products and sellers, create the missing star tables, and list the star schema's columns."""
    warehouse = Warehouse.scratch(spark)
    load_tables(warehouse, raw_orders(spark, data_dir), ["dim_product", "dim_seller"])
    ensure_star(warehouse)
    return describe_star(warehouse)


def reset_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a loaded warehouse, and list its star tables with their row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    counts_before = materialize(
        rebuild_star(warehouse, raw_orders(spark, data_dir)).toDF(
            "table_name", "rows_before"
        )
    )
    reset_star(warehouse)
    counts_after = (
        describe_star(warehouse)
        .groupBy("table_name")
        .agg(
            F.max("ordinal").alias("column_count"),
            F.max("row_count").alias("rows_after"),
        )
    )
    return counts_after.join(counts_before, "table_name").select(
        "table_name", "column_count", "rows_before", "rows_after"
    )


def star_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, and denormalize it into one wide sales table."""
    warehouse = Warehouse.scratch(spark)
    rebuild_star(warehouse, raw_orders(spark, data_dir))
    return denormalize_sales(read_star(warehouse))


def star_publish_under_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current extract over the prior one, and audit snapshot isolation for concurrent readers.

    Readers open the star schema before the load, between prepare and commit, and after the commit. All of them
    join their tables only at the end. ``mismatched_sales`` counts sales whose joined IDs differ from the
    extract for the reader's release, and is 0 as long as no reader mixes tables from two loads.
    """
    base_warehouse = Warehouse.scratch(spark)
    releases = StarReleases(spark, base_warehouse.database, base_warehouse.location)
    prior_extract = prior_orders(spark, data_dir)
    current_extract = raw_orders(spark, data_dir)
    first_release = releases.publish(prior_extract)
    readers = {"before": releases.open()}
    second_release = releases.prepare(current_extract)
    readers["during"] = releases.open()
    releases.commit(second_release)
    readers["after"] = releases.open()
    extracts = {first_release: prior_extract, second_release: current_extract}
    return union_all(
        compare_with_extract(read_star(warehouse), extracts[release_number]).select(
            lit(phase).alias("opened"), lit(release_number).alias("release"), "*"
        )
        for phase, (release_number, warehouse) in readers.items()
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension, upsert the feed into it, and return each member with its change status."""
    customers = StableKeyDimension(Warehouse.scratch(spark), CUSTOMER)
    customers.upsert(raw_orders(spark, data_dir), batch_id=0)
    customers.upsert(order_feed(spark, data_dir), batch_id=1)
    return customers.read_with_status(since=1)


def fact_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, merge the feed's orders into it, and return the facts with natural IDs."""
    star = MergedStar(Warehouse.scratch(spark))
    star.load(raw_orders(spark, data_dir))
    star.merge(order_feed(spark, data_dir), batch_id=1)
    return select_from_star(
        star.read(),
        ["order_id", "date_key", "customer_id", "product_id", "seller_id", *MEASURES],
    )


def fact_month_backfill(
    spark: SparkSession, data_dir: str, from_month: int = 202304
) -> DataFrame:
    """Load the prior extract's sales by month, backfill from ``from_month`` onward, and return monthly totals."""
    warehouse = Warehouse.scratch(spark)
    load_monthly_sales(warehouse, prior_orders(spark, data_dir))
    load_monthly_sales(warehouse, raw_orders(spark, data_dir), from_month)
    return compute_monthly_totals(warehouse)


def dormant_account_erasure(
    spark: SparkSession, data_dir: str, active_since: date = date(2023, 1, 1)
) -> DataFrame:
    """Load the extract and its star schema, erase dormant customers' PII, and return the erasure report."""
    warehouse = Warehouse.scratch(spark)
    rebuild_star(
        warehouse, warehouse.overwrite(STORED_EXTRACT, raw_orders(spark, data_dir))
    )
    erase_dormant_pii(warehouse, active_since)
    return build_erasure_report(warehouse, active_since)


def dim_seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each seller's address history with validity periods (SCD Type 2)."""
    return Warehouse.scratch(spark).overwrite(
        "dim_seller_history", build_seller_history(raw_orders(spark, data_dir))
    )


def feed_seller_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with the seller's address as of its purchase time."""
    return join_seller_address_as_of(
        order_feed(spark, data_dir), raw_orders(spark, data_dir)
    )


def order_header_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a fact table with one row per order."""
    return Warehouse.scratch(spark).overwrite(
        "fact_orders", build_order_headers(raw_orders(spark, data_dir))
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment to its sellers, exact to the cent."""
    return allocate_payments(raw_orders(spark, data_dir))


def _build_nightly_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_nightly_load(
        spark, extract_lines(spark, data_dir), warehouse.database, warehouse.location
    )
    return warehouse


def _load_and_read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_tables(warehouse, raw_orders(spark, data_dir), [table])
    return warehouse.read(table)
