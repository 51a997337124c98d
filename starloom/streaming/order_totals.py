"""Maintain per-order totals as items, duplicates and restatements arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from starloom.functions.money import cents, sum_amounts
from starloom.functions.text import is_non_empty
from starloom.operators.relational import union_all
from starloom.sources.batch_tables import UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.job import MicroBatchJob
from starloom.streaming.messages import deduplicate_stream

_ORDERS_SCHEMA = """order_id string, versions bigint, last_sent_at timestamp_ntz, items bigint, revenue_cents bigint,
             review_score double"""


class OrderTotals(MicroBatchJob):
    """Maintain the totals for the latest version of each order.

    New items for the stored version add to its totals, a newer version replaces them, and an older version only
    increments the version count.
    """

    name = "order_totals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._orders = UpsertTable(warehouse, self.name, _ORDERS_SCHEMA, ["order_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(is_non_empty("order_id"))
        revenue = cents("item_revenue").alias("revenue_cents")
        messages = valid_df.select(
            "order_id", "sent_at", "feed_id", revenue, "review_score"
        )
        # A marker row (null feed_id) represents each version and is emitted once, with that version's first item.
        return deduplicate_stream(
            union_all([messages, messages.select("order_id", "sent_at")])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_totals = self._orders.read(
            before=batch_id, matching=batch_df.select("order_id").distinct()
        )
        count_columns = {
            "items": isnotnull("feed_id").cast("int"),
            "versions": isnull("feed_id").cast("int"),
        }
        partial_totals = [
            stored_totals.withColumnRenamed("last_sent_at", "sent_at"),
            batch_df.withColumns(count_columns),
        ]
        version_totals = (
            union_all(partial_totals)
            .groupBy("order_id", col("sent_at").alias("last_sent_at"))
            .agg(
                *sum_amounts("versions", "items", "revenue_cents"),
                F.min("review_score").alias("review_score")
            )
        )
        latest_version = F.max(
            struct("last_sent_at", "items", "revenue_cents", "review_score")
        )
        order_totals = version_totals.groupBy("order_id").agg(
            F.sum("versions").alias("versions"), latest_version.alias("newest")
        )
        self._orders.upsert(
            order_totals.select("order_id", "versions", "newest.*"), batch_id
        )

    def read(self) -> DataFrame:
        return self._orders.read()
