"""Track hourly feed health metrics by message send time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, isnotnull, isnull, lit

from starloom.functions.dates import parse_purchase_date
from starloom.functions.money import sum_amounts
from starloom.operators.relational import union_all
from starloom.plans.sales import is_sale
from starloom.sources.batch_tables import UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.job import MicroBatchJob
from starloom.streaming.messages import count_deliveries

# A message is late if it is sent at least this many calendar days after the purchase date.
LATE_DAYS = 2

_FLAGS = ("rejected", "undated", "late")
_COUNTS = ("deliveries", "messages", *_FLAGS)


class FeedHealth(MicroBatchJob):
    """Count hourly deliveries, distinct messages, and messages that are undated, late or rejected from the fact table."""

    name = "feed_health"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS)
        self._hours = UpsertTable(
            warehouse,
            self.name,
            f"hour_start timestamp_ntz, {counts_ddl}",
            ["hour_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        purchase_date = parse_purchase_date()
        flags = (
            ~is_sale(),
            purchase_date.isNull(),
            datediff(col("sent_at").cast("date"), purchase_date) >= LATE_DAYS,
        )
        # Avoid date_trunc: it converts through the session time zone and shifts the hour in a daylight saving gap.
        hour_start = expr(
            "CAST(CAST(sent_at AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(sent_at)) AS hour_start"
        )
        messages = stream_df.select(
            hour_start,
            "feed_id",
            *(flag.cast("int").alias(name) for name, flag in zip(_FLAGS, flags)),
        )
        # Each delivery also counts toward a rollup row (null feed_id) that holds the hour's total deliveries.
        return count_deliveries(
            union_all([messages, messages.select("hour_start")])
        ).where("is_first OR feed_id IS NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_deliveries = batch_df.where(isnull("feed_id")).select(
            "hour_start", "deliveries"
        )
        partial_counts = [
            hourly_deliveries,
            self._hours.read(
                before=batch_id, matching=hourly_deliveries.select("hour_start")
            ).drop("deliveries"),
            batch_df.where(isnotnull("feed_id")).select(
                "hour_start", lit(1).alias("messages"), *_FLAGS
            ),
        ]
        self._hours.upsert(
            union_all(partial_counts).groupBy("hour_start").agg(*sum_amounts(*_COUNTS)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._hours.read()
