"""Upsert each seller's latest address from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from starloom.functions.text import descending_sort_key, is_non_empty
from starloom.schemas import SELLER, TIMESTAMP
from starloom.sources.batch_tables import UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.job import MicroBatchJob

_SELLERS_SCHEMA = """seller_id string, seller_city string, seller_state string, seller_lat double, seller_lng double,
              latest_timestamp string"""


class SellerAddresses(MicroBatchJob):
    """Track one row per seller in a streaming aggregation, and upsert the sellers present in each micro-batch.

    Rows are ranked by purchase timestamp, as in the nightly load, so a late-arriving row never overwrites a newer one.
    """

    name = "seller_addresses"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._sellers = UpsertTable(
            warehouse, self.name, _SELLERS_SCHEMA, ["seller_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sort_keys = [descending_sort_key(TIMESTAMP), *map(col, SELLER.attributes)]
        nulls_last_key = struct(
            *(field for key in sort_keys for field in (key.isNull(), key))
        )
        address = struct(*SELLER.attributes, col(TIMESTAMP).alias("latest_timestamp"))
        by_seller = (
            stream_df.where(is_non_empty("seller_id"))
            .withColumn("rank", nulls_last_key)
            .groupBy("seller_id")
        )
        return by_seller.agg(min_by(address, "rank").alias("address")).select(
            "seller_id", "address.*"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sellers.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._sellers.read()
