"""Incrementally sessionize each buyer's purchases."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    when,
)

from starloom.functions.dates import parse_purchase_timestamp
from starloom.functions.text import is_non_empty
from starloom.operators.ordering import OrderedGroups, previous_value
from starloom.operators.relational import union_all
from starloom.plans.sales import BUYER_ID
from starloom.runtime.scratch import materialize
from starloom.sources.batch_tables import AppendTable, UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.job import MicroBatchJob

_PURCHASES_SCHEMA = (
    f"{BUYER_ID} string, order_id string, bought_at timestamp_ntz, day date"
)
# Bucketing and sorting purchases by these keys spreads a skewed buyer across buckets and lets scans skip days.
_BUYER_DAY_KEYS = ["day", BUYER_ID]
_SESSIONS_SCHEMA = f"{BUYER_ID} string, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint"


class BuyerSessions(MicroBatchJob):
    """Group each buyer's purchases into sessions in which consecutive purchases are at most ``gap`` apart.

    A late-arriving purchase can extend a session backwards or merge two sessions. Each batch therefore reopens the
    sessions within ``gap`` of its purchases and recomputes them, reading stored purchases only for the affected days.
    """

    name = "buyer_sessions"

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)):
        super().__init__(warehouse)
        self._gap = make_dt_interval(secs=lit(gap.total_seconds()))
        self._purchases = AppendTable(
            warehouse,
            f"{self.name}_purchases",
            _PURCHASES_SCHEMA,
            bucket_by=_BUYER_DAY_KEYS,
        )
        self._sessions = UpsertTable(
            warehouse, self.name, _SESSIONS_SCHEMA, [BUYER_ID, "session_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(is_non_empty(BUYER_ID) & is_non_empty("order_id"))
        return valid_df.select(
            BUYER_ID, "order_id", parse_purchase_timestamp().alias("bought_at")
        ).where(isnotnull("bought_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_purchases = batch_df.withColumn("day", to_date("bought_at"))
        self._purchases.append(new_purchases.distinct(), batch_id)
        affected_sessions = materialize(self._sessions_near(new_purchases, batch_id))
        updated_sessions = self._sessionize(
            union_all(
                [batch_df, self._purchases_in(affected_sessions, batch_id)]
            ).distinct()
        )
        self._sessions.upsert(
            union_all(
                [updated_sessions, affected_sessions.withColumn("deleted", lit(True))]
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _sessions_near(self, new_purchases: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions within the session gap of the new purchases' time range for any buyer and day."""
        time_ranges = new_purchases.groupBy(*_BUYER_DAY_KEYS).agg(
            F.min("bought_at").alias("since"), F.max("bought_at").alias("until")
        )
        stored_sessions = self._sessions.read(
            before=batch_id, matching=time_ranges.select(BUYER_ID).distinct()
        ).drop("orders")
        lower_bound = col("session_start") - self._gap
        upper_bound = col("session_end") + self._gap
        joined_df = stored_sessions.withColumn(
            "day", _explode_date_range(lower_bound, upper_bound)
        ).join(time_ranges, _BUYER_DAY_KEYS)
        return (
            joined_df.where(
                (lower_bound <= col("until")) & (upper_bound >= col("since"))
            )
            .select(*stored_sessions.columns)
            .distinct()
        )

    def _purchases_in(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        session_days = sessions.withColumn(
            "day", _explode_date_range(col("session_start"), col("session_end"))
        )
        days = [
            lit(day).cast("date")
            for (day,) in session_days.select(col("day").cast("string"))
            .distinct()
            .collect()
        ]
        stored_purchases = self._purchases.read(before=batch_id).where(
            col("day").isin(days)
        )
        joined_df = stored_purchases.join(
            session_days.hint("shuffle_hash"), _BUYER_DAY_KEYS
        )
        return joined_df.where(
            "bought_at BETWEEN session_start AND session_end"
        ).select(BUYER_ID, "order_id", "bought_at")

    def _sessionize(self, purchases: DataFrame) -> DataFrame:
        is_same_session = col("bought_at") <= col("last_bought_at") + self._gap
        new_session_start = when(is_same_session, None).otherwise(col("bought_at"))
        ordered_purchases = (
            OrderedGroups.sort_many(purchases, [BUYER_ID], ["bought_at", "order_id"])
            .with_measures(last_bought_at=previous_value("bought_at"))
            .with_measures(last_opened_at=previous_value(new_session_start))
        )
        by_session = ordered_purchases.rows().groupBy(
            BUYER_ID,
            coalesce(new_session_start, "last_opened_at").alias("session_start"),
        )
        return by_session.agg(
            F.max("bought_at").alias("session_end"),
            count_distinct("order_id").alias("orders"),
        )


def _explode_date_range(start: Column, end: Column) -> Column:
    return explode(sequence(start.cast("date"), end.cast("date")))
