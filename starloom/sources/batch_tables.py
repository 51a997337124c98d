"""Warehouse tables with exactly-once writes keyed by batch ID. Only one writer at a time is supported.

Each batch is a partition, registered in the catalog only after it is fully written. An existing batch is not
written again, and a job can read a table as it was before its batch. Together these make it safe to replay a batch
after a failure at any point.

Write and shuffle volume scale with the batch size. Key lookups still scan the stored rows, but the tables are
bucketed, so only the incoming batch is shuffled.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from starloom.operators.relational import align_to_schema, digest, first_per_group
from starloom.sources.warehouse import Warehouse

# Number of partitions in one tier that an upsert table compacts into a single partition of the next tier.
MERGE_FAN_IN = 16


class BatchConflictError(ValueError):
    """Raised when a batch is out of order or reuses a batch ID with different data."""


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        bucket_by: Sequence[str] = (),
    ):
        self.warehouse, self.name = warehouse, name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        warehouse.create_table(
            name,
            StructType([*self.schema]).add("batch_id", "long"),
            ["batch_id"],
            bucket_by,
        )

    @cached_property
    def _last_batch(self) -> int:
        return max(self.batches(), default=-1)

    def batches(self) -> list[int]:
        """Return the IDs of non-empty batches in ascending order."""
        return sorted(
            partition["batch_id"] for partition in self.warehouse.partitions(self.name)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the stored rows with their ``batch_id``, optionally limited to batch IDs less than ``before``."""
        df = self.warehouse.read(self.name)
        return df if before is None else df.where(col("batch_id") < before)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self.read().where(col("batch_id") == batch_id).drop("batch_id")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Only the latest batch may be replayed, and only with identical rows."""
        if batch_id < self._last_batch:
            raise BatchConflictError(
                f"{self.name} holds later batches than this one; was its checkpoint lost?"
            )
        if not self.warehouse.partitions(self.name, batch_id=batch_id):
            self.warehouse.overwrite_partitions(
                self.name, df.withColumn("batch_id", lit(batch_id))
            )
        elif digest(align_to_schema(df, self.schema)) != digest(
            self.read_batch(batch_id)
        ):
            raise BatchConflictError(
                f"{self.name} holds other rows for this batch; was its checkpoint lost?"
            )
        self._last_batch = batch_id


class UpsertTable:
    """A merge-on-read table with one row per key. Each batch appends its upserts and deletes to a changelog.

    Reads select the latest change per key. The changelog is bucketed by the first key column. Batch n is stored as
    partition 2n, reserving odd IDs for compacted partitions. Compaction drops superseded versions unless
    ``keep_history`` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        keep_history: bool = False,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._keep_history = keep_history
        log_schema = (
            StructType([*self.schema])
            .add("changed_in", "long")
            .add("deleted", "boolean")
        )
        self._log = AppendTable(
            warehouse, f"{name}_changes", log_schema, bucket_by=self.keys[:1]
        )
        warehouse.spark.sql(f"""CREATE VIEW IF NOT EXISTS {warehouse.qualified(name)} AS
                SELECT {", ".join(self.schema.names)}
                FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY changed_in DESC, deleted) age
                      FROM {warehouse.qualified(self._log.name)})
                WHERE age = 1 AND NOT deleted""")

    def changes(self, before: int | None = None) -> DataFrame:
        """Return all stored row versions, for aggregations that are unaffected by superseded versions."""
        if before is None:
            return self._log.read()
        if not self._keep_history and any(
            log_id % 2 and log_id > 2 * before for log_id in self._log.batches()
        ):
            raise BatchConflictError(
                f"{self._log.name} has merged later batches, and keeps no history"
            )
        return self._log.read().where(
            (col("batch_id") != 2 * before) & (col("changed_in") < before)
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``.

        ``matching`` holds distinct values of the first key column. It is shuffled to match the table's bucketing
        and filters the rows with a semi join.
        """
        changes_df = self.changes(before)
        if matching is not None:
            changes_df = changes_df.join(
                matching.hint("shuffle_hash"), self.keys[0], "semi"
            )
        return self._last(changes_df).where(~col("deleted")).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its rows as stored in the changelog.

        A row whose optional ``deleted`` column is true deletes its key, unless the same batch also upserts that key.
        """
        is_deleted = (
            col("deleted").eqNullSafe(True) if "deleted" in df.columns else lit(False)
        )
        self._merge_changes(before=batch_id)
        self._log.append(
            df.withColumns({"changed_in": lit(batch_id), "deleted": is_deleted}),
            2 * batch_id,
        )
        return self._log.read_batch(2 * batch_id)

    def _last(self, changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, self.keys, [desc("changed_in"), "deleted"])

    def _merge_changes(self, before: int) -> None:
        """Compact the previous 16 batches on every 16th batch, the previous 256 on every 256th, and so on.

        This keeps write amplification logarithmic. The compacted partition is written before its source partitions
        are dropped, so a failure in between does not affect results.
        """
        num_batches = 1
        while before and before % (num_batches * MERGE_FAN_IN) == 0:
            num_batches *= MERGE_FAN_IN
        if num_batches == 1:
            return
        compacted_id = 2 * before - 1
        existing_ids = self._log.batches()
        source_ids = [
            log_id
            for log_id in existing_ids
            if 2 * (before - num_batches) <= log_id < compacted_id
        ]
        if source_ids and compacted_id not in existing_ids:
            changes_df = self._log.read().where(col("batch_id").isin(source_ids))
            self._log.append(
                changes_df if self._keep_history else self._last(changes_df),
                compacted_id,
            )
        for source_id in source_ids:
            self._log.warehouse.drop_partition(self._log.name, batch_id=source_id)
