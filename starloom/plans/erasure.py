"""Erase the PII of dormant customers, preserving all sales and keys.

PII is erased from both the stored extract and the customer dimension, so that a refresh cannot restore it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.functions.dates import parse_purchase_date
from starloom.functions.text import is_non_empty
from starloom.operators.joins import lookup
from starloom.operators.relational import union_all
from starloom.plans.sales import BUYER_ID
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse

# Warehouse-managed table that holds the typed extract.
STORED_EXTRACT = "stored_orders"
PII_COLUMNS = (
    BUYER_ID,
    "customer_city",
    "customer_state",
    "cust_city",
    "cust_state",
    "cust_lat",
    "cust_lng",
)


def erase_dormant_pii(warehouse: Warehouse, active_since: date) -> None:
    """Null out PII for dormant accounts (see :func:`flag_dormant_accounts`) and for inactive rows with no account.

    Both tables are rewritten and their old files deleted. The operation is idempotent, and rerunning it completes
    an erasure that failed partway through.
    """
    raw_df = warehouse.read(STORED_EXTRACT)
    customers_df = warehouse.read("dim_customer")
    with scratch_scope(warehouse.spark):
        buyers_df = _get_active_buyers(raw_df, active_since)
        accounts_df = materialize(
            _flag_accounts_for_erasure(raw_df, buyers_df, active_since)
        )
        warehouse.stage(
            STORED_EXTRACT,
            _erase_extract_pii(raw_df, buyers_df, accounts_df, active_since),
        )
        flagged_df = lookup(customers_df, accounts_df, "customer_id", "left")
        warehouse.stage(
            "dim_customer",
            _nullify_pii(
                flagged_df, coalesce("erased", lit(True)), customers_df.columns
            ),
        )
    for table in (STORED_EXTRACT, "dim_customer"):
        warehouse.swap_in(table)


def flag_dormant_accounts(raw_df: DataFrame, active_since: date) -> DataFrame:
    """Flag each ``customer_id`` as ``erased`` if none of its rows is recent or shares a buyer with a recent row."""
    return _flag_accounts_for_erasure(
        raw_df, _get_active_buyers(raw_df, active_since), active_since
    )


def build_erasure_report(warehouse: Warehouse, active_since: date) -> DataFrame:
    """Return each stored customer with its ``erased`` flag and the number of its extract rows that still have PII."""
    raw_df = warehouse.read(STORED_EXTRACT)
    customers_df = warehouse.read("dim_customer")
    pii_counts_df = raw_df.groupBy("customer_id").agg(
        count_if(_has_pii()).alias("detail_rows")
    )
    joined_df = customers_df.join(
        flag_dormant_accounts(raw_df, active_since), "customer_id"
    ).join(pii_counts_df, "customer_id")
    return joined_df.select(*customers_df.columns, "erased", "detail_rows")


def _is_recent(active_since: date) -> Column:
    return (parse_purchase_date() >= active_since).eqNullSafe(True)


def _has_pii() -> Column:
    return expr(" OR ".join(f"{name} IS NOT NULL" for name in PII_COLUMNS))


def _get_active_buyers(raw_df: DataFrame, active_since: date) -> DataFrame:
    buyers_df = materialize(
        raw_df.where(_is_recent(active_since) & is_non_empty(BUYER_ID))
        .select(BUYER_ID)
        .distinct()
    )
    return buyers_df.withColumn("is_active", lit(True))


def _flag_accounts_for_erasure(
    raw_df: DataFrame, buyers_df: DataFrame, active_since: date
) -> DataFrame:
    """Flag dormant accounts. A recent row already makes its account active, so it skips the buyer lookup."""
    orders_df = raw_df.where(is_non_empty("customer_id"))
    is_recent = _is_recent(active_since)
    recent_df = orders_df.where(is_recent).select(
        "customer_id", lit(True).alias("is_active")
    )
    non_recent_df = lookup(
        orders_df.where(~is_recent).select("customer_id", BUYER_ID),
        buyers_df,
        BUYER_ID,
        "left",
    ).drop(BUYER_ID)
    return (
        union_all([recent_df, non_recent_df])
        .groupBy("customer_id")
        .agg((count("is_active") == 0).alias("erased"))
    )


def _erase_extract_pii(
    raw_df: DataFrame, buyers_df: DataFrame, accounts_df: DataFrame, active_since: date
) -> DataFrame:
    """Return all extract rows, with PII set to null for dormant customers.

    Shuffling full rows is expensive. Rows that are recent or have no PII cannot change, so they bypass the joins.
    Every other row is joined once: on its account or, if it has none, on its buyer.
    """
    is_candidate = ~_is_recent(active_since) & _has_pii()
    has_account = is_non_empty("customer_id")
    by_account_df = lookup(
        raw_df.where(has_account & is_candidate),
        accounts_df.where("erased"),
        "customer_id",
        "left",
    )
    by_buyer_df = lookup(
        raw_df.where(~has_account & is_candidate), buyers_df, BUYER_ID, "left"
    )
    return union_all(
        [
            raw_df.where(~is_candidate),
            _nullify_pii(by_account_df, isnotnull("erased"), raw_df.columns),
            _nullify_pii(by_buyer_df, isnull("is_active"), raw_df.columns),
        ]
    )


def _nullify_pii(df: DataFrame, is_dormant: Column, columns: list[str]) -> DataFrame:
    masked_cols = {
        name: when(~is_dormant, col(name)) for name in columns if name in PII_COLUMNS
    }
    return df.withColumns(masked_cols).select(*columns)
