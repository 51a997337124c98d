"""Maintain daily sales per category, retracting an order's previous contributions when it is restated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline_outer,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from starloom.functions.dates import parse_purchase_date
from starloom.functions.money import cents, sum_amounts
from starloom.functions.text import is_non_empty
from starloom.operators.joins import lookup_small_batch
from starloom.operators.relational import first_per_group, union_all
from starloom.plans.sales import is_sale
from starloom.runtime.scratch import materialize
from starloom.sources.batch_tables import UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.job import MicroBatchJob
from starloom.streaming.messages import deduplicate_stream

_DAILY_SALES_SCHEMA = (
    "sale_date date, category string, items bigint, revenue_cents bigint"
)
_ORDERS_SCHEMA = f"order_id string, sent_at timestamp_ntz, shares array<struct<{_DAILY_SALES_SCHEMA}>>"
_DAY = ("sale_date", "category")
_FIGURES = ("items", "revenue_cents")


class DailyCategorySales(MicroBatchJob):
    """Aggregate daily item counts and revenue from the latest version of each order.

    Categories are looked up in ``dim_product`` and are null for unmatched products. Each order's contributions
    are stored, so they are retracted from their original date and category even after a nightly load.
    """

    name = "daily_category_sales"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._orders = UpsertTable(
            warehouse, f"{self.name}_by_order", _ORDERS_SCHEMA, ["order_id"]
        )
        self._days = UpsertTable(warehouse, self.name, _DAILY_SALES_SCHEMA, _DAY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Keep non-sale and undated messages with a null date: their version still supersedes the previous one.
        messages = stream_df.where(is_non_empty("order_id")).select(
            *("feed_id", "sent_at", "order_id", "product_id"),
            when(is_sale(), parse_purchase_date()).alias("sale_date"),
            cents("item_revenue").alias("revenue_cents"),
        )
        return deduplicate_stream(messages)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        products = self.warehouse.read("dim_product").selectExpr(
            "product_id", "product_category_name AS category"
        )
        items = lookup_small_batch(batch_df, products, "product_id", "left").withColumn(
            "items", lit(1)
        )
        stored_orders = materialize(
            self._orders.read(
                before=batch_id, matching=batch_df.select("order_id").distinct()
            )
        )
        updated_orders = self._orders.upsert(
            _get_latest_contributions(
                union_all([_explode_contributions(stored_orders), items])
            ),
            batch_id,
        )

        retractions = _explode_contributions(stored_orders).withColumns(
            {name: -col(name) for name in _FIGURES}
        )
        deltas = (
            union_all([_explode_contributions(updated_orders), retractions])
            .where(isnotnull("sale_date"))
            .select(*_DAY, *_FIGURES)
        )
        stored_totals = self._days.read(
            before=batch_id, matching=deltas.select("sale_date").distinct()
        )
        daily_totals = (
            union_all([stored_totals, deltas])
            .groupBy(*_DAY)
            .agg(*sum_amounts(*_FIGURES))
        )
        self._days.upsert(
            daily_totals.withColumn("deleted", col("items") == 0), batch_id
        )

    def read(self) -> DataFrame:
        return self._days.read()


def _explode_contributions(orders: DataFrame) -> DataFrame:
    """Return one row per contribution. A version with none yields a null-date row, so it still supersedes older ones."""
    return orders.select("order_id", "sent_at", inline_outer("shares"))


def _get_latest_contributions(df: DataFrame) -> DataFrame:
    """Return each order's latest ``sent_at`` and that version's contributions by date and category."""
    daily_totals = df.groupBy("order_id", "sent_at", *_DAY).agg(*sum_amounts(*_FIGURES))
    contributions = sort_array(
        collect_list(when(isnotnull("sale_date"), struct(*_DAY, *_FIGURES)))
    )
    versions = daily_totals.groupBy("order_id", "sent_at").agg(
        contributions.alias("shares")
    )
    return first_per_group(versions, ["order_id"], [desc("sent_at")])
