"""Incrementally load the star schema from a stream of raw rows."""

from pyspark.sql import DataFrame

from starloom.plans.stable_dimensions import StableKeyDimensions
from starloom.plans.star import KEYS_AND_IDS, Star, build_fact_sales, select_from_star
from starloom.schemas import FACT_SALES, MEASURES
from starloom.sources.batch_tables import AppendTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.job import MicroBatchJob


class StreamingStar(MicroBatchJob):
    """Upsert the four dimensions before appending facts, so that foreign keys in the fact table always resolve."""

    name = "live_fact_sales"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._dimensions = StableKeyDimensions(warehouse, "live")
        self._facts = AppendTable(warehouse, self.name, FACT_SALES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("cust_city", "cust_state")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._facts.append(
            build_fact_sales(batch_df, self._dimensions.upsert(batch_df, batch_id)),
            batch_id,
        )

    def tables(self) -> Star:
        """Return the current fact table and its four dimension tables."""
        return {
            **self._dimensions.read(),
            "fact_sales": self._facts.read().drop("batch_id"),
        }

    def read(self) -> DataFrame:
        return select_from_star(
            self.tables(), ["order_id", "date_key", *KEYS_AND_IDS, *MEASURES]
        )
