"""Merge new, late-arriving and updated orders into a stored star schema without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, sort_array
from pyspark.sql.types import StructType

from starloom.functions.dates import (
    date_key,
    month_key_of_date_key,
    parse_purchase_date,
)
from starloom.functions.text import is_non_empty
from starloom.operators.joins import lookup
from starloom.operators.relational import digest, latest_per_key, union_all
from starloom.plans.monthly import write_months
from starloom.plans.sales import sales
from starloom.plans.stable_dimensions import StableKeyDimensions
from starloom.plans.star import Star, build_fact_sales
from starloom.runtime import files
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.schemas import DIMENSIONS, FACT_SALES, MEASURES, ORDER_FEED, TIMESTAMP
from starloom.sources.batch_tables import BatchConflictError, UpsertTable
from starloom.sources.warehouse import Warehouse

_FACT_TABLE = "merged_fact_sales"
_ORDERS_SCHEMA = "order_id string, sent_at timestamp_ntz, months array<int>"
_SALE_COLUMNS = (
    "order_id",
    TIMESTAMP,
    *(dimension.natural_id for dimension in DIMENSIONS),
    *MEASURES,
)
# Partition value for sales that have no date.
_UNDATED_MONTH_KEY = 0


class MergedStar:
    """A star schema with stable surrogate keys and a fact table partitioned by month and batch ID.

    Call :meth:`load` once (batch 0), then :meth:`merge` feeds with increasing batch IDs.
    After a failure, retry with the same batch ID and input. An out-of-order batch, or a batch ID reused with
    different input, raises :class:`BatchConflictError` before anything is changed.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._dimensions = StableKeyDimensions(warehouse, "merged")
        # Index of each order's version and month partitions, so a merge can avoid scanning the fact table.
        self._orders = UpsertTable(
            warehouse, "merged_orders", _ORDERS_SCHEMA, ["order_id"]
        )
        # Checkpoint directory of empty marker files: ``<batch>-<input digest>``, ``<batch>-written``, ``<batch>-done``.
        self._progress = f"{warehouse.location}/checkpoints/{_FACT_TABLE}"
        self.quarantine = UpsertTable(
            warehouse, "messages_without_order", ORDER_FEED, ["feed_id"]
        )
        fact_schema = (
            StructType([*FACT_SALES])
            .add("month_key", "integer")
            .add("batch_id", "long")
        )
        warehouse.create_table(
            _FACT_TABLE, fact_schema, partition_by=["month_key", "batch_id"]
        )

    def read(self) -> Star:
        """Return the current state of all five tables."""
        return {
            **self._dimensions.read(),
            "fact_sales": self._warehouse.read(_FACT_TABLE).select(*FACT_SALES.names),
        }

    def load(self, raw: DataFrame) -> None:
        """Populate the empty star schema from a full extract."""
        if "done" in self._begin(raw, 0):
            return
        with scratch_scope(self._spark):
            self._write(_facts(raw, self._dimensions.upsert(raw, 0)), 0)
            order_months = _collect_months_by_order(
                self._warehouse.read(_FACT_TABLE).where(is_non_empty("order_id"))
            )
            self._orders.upsert(
                order_months.withColumn("sent_at", lit(None).cast("timestamp_ntz")), 0
            )
        self._mark(0, "done")

    def merge(self, feed: DataFrame, batch_id: int) -> None:
        """Replace all stored rows of each order in ``feed`` with that order's latest version.

        The feed must contain complete versions. Versions older than one already merged are ignored, and messages
        without an order ID are quarantined. Only months with rows to replace are read. They are rewritten to new
        partitions, and their old partitions are dropped last; other months just get an additional partition.
        """
        completed_steps = self._begin(feed, batch_id)
        if "done" in completed_steps:
            return
        with scratch_scope(self._spark):
            messages = materialize(feed.distinct())
            valid_messages = messages.where(is_non_empty("order_id"))
            orders = materialize(self._newest_versions(valid_messages, batch_id))
            months_to_rewrite = [
                month
                for (month,) in orders.select(explode("months")).distinct().collect()
            ]
            if "written" not in completed_steps:
                self.quarantine.upsert(
                    messages.where(~is_non_empty("order_id")), batch_id
                )
                self._store_versions(
                    valid_messages, orders.drop("months"), months_to_rewrite, batch_id
                )
                self._mark(batch_id, "written")
        for month in months_to_rewrite:
            for partition in self._warehouse.partitions(_FACT_TABLE, month_key=month):
                if partition["batch_id"] < batch_id:
                    self._warehouse.drop_partition(_FACT_TABLE, **partition)
        self._mark(batch_id, "done")

    def _newest_versions(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return each order's latest ``sent_at`` and stored ``months``, unless a newer version is already merged."""
        # Both uses of this DataFrame share one scan and one shuffle; an aggregate would be planned separately for each.
        incoming = latest_per_key(
            messages.select("order_id", "sent_at"), "order_id", "sent_at", []
        )
        stored = self._orders.read(
            batch_id, incoming.select("order_id")
        ).withColumnRenamed("sent_at", "merged")
        return (
            incoming.join(stored, "order_id", "left")
            .where("merged IS NULL OR merged <= sent_at")
            .drop("merged")
        )

    def _store_versions(
        self,
        messages: DataFrame,
        latest_versions: DataFrame,
        months_to_rewrite: list[int],
        batch_id: int,
    ) -> None:
        latest_messages = lookup(
            messages, latest_versions.toDF("order_id", "newest"), "order_id"
        ).where("sent_at = newest")
        # Materialize before the surrogate key lookups, or hot key detection would recompute the join above.
        new_sales = materialize(
            sales(latest_messages).select(
                *_SALE_COLUMNS, date_key(parse_purchase_date()).alias("date_key")
            )
        )
        new_facts = _facts(new_sales, self._dimensions.upsert(messages, batch_id))
        existing_facts = self._warehouse.read(_FACT_TABLE).where(
            col("month_key").isin(months_to_rewrite) & (col("batch_id") < batch_id)
        )
        self._write(
            union_all(
                [
                    lookup(
                        existing_facts,
                        latest_versions.select("order_id"),
                        "order_id",
                        "anti",
                    ),
                    new_facts,
                ]
            ),
            batch_id,
        )
        self._orders.upsert(
            latest_versions.join(
                _collect_months_by_order(_with_month_key(new_sales)), "order_id", "left"
            ),
            batch_id,
        )

    def _write(self, facts: DataFrame, batch_id: int) -> None:
        write_months(
            self._warehouse, _FACT_TABLE, facts.withColumn("batch_id", lit(batch_id))
        )

    def _begin(self, df: DataFrame, batch_id: int) -> set[str]:
        """Register the batch ID with its input digest, and return the steps completed by previous attempts."""
        steps_by_batch: dict[int, set[str]] = {}
        for marker in files.list_names(self._spark, self._progress):
            marker_batch_id, step = marker.split("-")
            steps_by_batch.setdefault(int(marker_batch_id), set()).add(step)
        input_digest = digest(df)
        last_batch_id = max(steps_by_batch, default=-1)
        if batch_id in steps_by_batch:
            if input_digest not in steps_by_batch[batch_id]:
                raise BatchConflictError(
                    f"batch {batch_id} was given other rows before"
                )
            return steps_by_batch[batch_id]
        if batch_id <= last_batch_id:
            raise BatchConflictError(
                f"batch {batch_id} can't come after batch {last_batch_id}"
            )
        if steps_by_batch and "done" not in steps_by_batch[last_batch_id]:
            raise BatchConflictError(
                f"batch {last_batch_id} didn't finish, and must be run again first"
            )
        self._mark(batch_id, input_digest)
        return set()

    def _mark(self, batch_id: int, step: str) -> None:
        files.create_file(self._spark, f"{self._progress}/{batch_id}-{step}")


def _facts(raw: DataFrame, dimensions: Star) -> DataFrame:
    return _with_month_key(build_fact_sales(raw, dimensions))


def _with_month_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "month_key", coalesce(month_key_of_date_key(), lit(_UNDATED_MONTH_KEY))
    )


def _collect_months_by_order(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_id").agg(
        sort_array(collect_set("month_key")).alias("months")
    )
