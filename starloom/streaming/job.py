"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that maintains warehouse tables."""

    name: str
    """Name of the job's main table and of its checkpoint, which is stored alongside the tables it tracks."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream_df`` that can be started with any trigger and resumes from the checkpoint."""
        return self.sink(stream_df).option(
            "checkpointLocation", f"{self.warehouse.location}/checkpoints/{self.name}"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""


class MicroBatchJob(StreamJob):
    """A streaming job that idempotently merges each micro-batch into warehouse tables."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Reduce the input to the rows and columns that :meth:`apply` needs."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the target tables."""

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so the source is read only once and joins are planned from the batch's actual size.
        with scratch_scope(self.warehouse.spark):
            self.apply(materialize(batch_df, self.warehouse.spark), batch_id)
