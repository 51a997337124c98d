"""Incrementally updated dimensions whose surrogate keys never change, so that stored facts stay valid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from starloom.operators.joins import join_null_safe
from starloom.operators.ordering import with_surrogate_key
from starloom.operators.relational import (
    align_to_schema,
    first_per_group,
    latest_order,
    union_all,
)
from starloom.plans.sales import get_latest_members
from starloom.plans.star import Star, build_dim_date
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import materialize_partitioned
from starloom.schemas import DIM_DATE, DIMENSIONS, TIMESTAMP, Dimension
from starloom.sources.batch_tables import UpsertTable
from starloom.sources.warehouse import Warehouse


class StableKeyDimension:
    """A dimension table whose surrogate keys never change.

    Each member stores the timestamp of its source row. A batch therefore only needs to be compared with
    the stored members, and a late-arriving row never overwrites newer attributes.
    """

    def __init__(
        self, warehouse: Warehouse, dimension: Dimension, prefix: str = "stable"
    ):
        self.dimension = dimension
        schema = dimension.schema.add(TIMESTAMP, "string")
        table_name = f"{prefix}_{dimension.table}"
        self._table = UpsertTable(
            warehouse, table_name, schema, [dimension.natural_id], keep_history=True
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current dimension, or its state before the given batch."""
        return align_to_schema(self._table.read(before), self.dimension.schema)

    def upsert(self, raw: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of raw rows, and return its natural IDs with their surrogate keys.

        New IDs get the next available keys in ascending ID order. Only new and changed members are written.
        """
        natural_id = self.dimension.natural_id
        key = self.dimension.key
        members = get_latest_members(raw, self.dimension)
        max_key = self._table.changes(before=batch_id).agg(F.max(key)).first()[0]
        if max_key is None:
            return self._table.upsert(
                with_surrogate_key(members, [natural_id], key), batch_id
            ).select(natural_id, key)

        # Both uses of ``members`` share one scan and one shuffle of the batch, and both windows share one sort.
        stored = self._table.read(before=batch_id, matching=members.select(natural_id))
        candidates = union_all([stored, members]).withColumn("incoming", isnull(key))
        sort_order = [*latest_order(TIMESTAMP, self.dimension.attributes), "incoming"]
        window = Window.partitionBy(natural_id).orderBy(*sort_order)
        stored_key = F.max(key).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        latest_members = first_per_group(
            candidates.withColumn(key, stored_key), [natural_id], sort_order
        )
        change_type = (
            when(isnull(key), "new").when(col("incoming"), "changed").otherwise("kept")
        )
        classified = materialize_partitioned(
            latest_members.withColumn("outcome", change_type), "outcome"
        )
        inserts, updates, unchanged = (
            classified.where(col("outcome") == name)
            for name in ("new", "changed", "kept")
        )
        keyed_inserts = with_surrogate_key(inserts, [natural_id], key, after=max_key)
        upserted = self._table.upsert(union_all([updates, keyed_inserts]), batch_id)
        return union_all([unchanged, upserted]).select(natural_id, key)

    def read_with_status(self, since: int) -> DataFrame:
        """Return each member with its change ``status`` from batch ``since`` onward: inserted, updated or unchanged."""
        natural_id = self.dimension.natural_id
        attributes = struct(*self.dimension.attributes)
        previous = self.read(before=since).select(
            natural_id, attributes.alias("earlier")
        )
        status = (
            when(isnull("earlier"), "inserted")
            .when(col("earlier") == attributes, "unchanged")
            .otherwise("updated")
        )
        joined = self.read().join(previous, natural_id, "left")
        return joined.select(*self.dimension.schema.names, status.alias("status"))


class IncrementalDateDimension:
    """A date dimension table to which each batch adds its new dates."""

    def __init__(self, warehouse: Warehouse, prefix: str):
        self._table = UpsertTable(
            warehouse, f"{prefix}_dim_date", DIM_DATE, ["date_key"]
        )

    def read(self) -> DataFrame:
        """Return the current dimension."""
        return self._table.read()

    def upsert(self, raw: DataFrame, batch_id: int) -> DataFrame:
        """Insert the new dates from a batch of raw rows, and return all dates in the batch."""
        dates = build_dim_date(raw)
        existing_keys = self._table.changes(before=batch_id).select("date_key")
        self._table.upsert(
            join_null_safe(dates, existing_keys, ["date_key"], "anti"), batch_id
        )
        return dates


class StableKeyDimensions:
    """All four dimensions of a star schema, stored as ``<prefix>_dim_date``, ``<prefix>_dim_customer`` and so on."""

    def __init__(self, warehouse: Warehouse, prefix: str):
        self._spark = warehouse.spark
        self._tables = {"dim_date": IncrementalDateDimension(warehouse, prefix)}
        self._tables |= {
            dimension.table: StableKeyDimension(warehouse, dimension, prefix)
            for dimension in DIMENSIONS
        }

    def read(self) -> Star:
        """Return the current dimensions."""
        return {name: table.read() for name, table in self._tables.items()}

    def upsert(self, raw: DataFrame, batch_id: int) -> Star:
        """Upsert a batch into all four dimensions, and return the members that its facts can reference."""
        return map_concurrently(
            self._spark,
            lambda name: self._tables[name].upsert(raw, batch_id),
            self._tables,
        )
