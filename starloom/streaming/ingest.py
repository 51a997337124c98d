"""Ingest extract files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.sources.delimited import data_lines, parse_lines
from starloom.streaming.job import StreamJob


class ExtractIngest(StreamJob):
    """Parse a text stream and append the rows to a table, along with their source file name.

    The file source logs the files it has read and the file sink logs those it has committed, so each input
    file is ingested exactly once. No shuffle is required.
    """

    name = "ingested_orders"

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_lines(data_lines(stream_df))
        self.warehouse.create_table(self.name, parsed_df.schema)
        table_dir = f"{self.warehouse.location}/{self.name}"
        return parsed_df.writeStream.format("orc").options(
            path=table_dir, compression="snappy"
        )

    def read(self) -> DataFrame:
        self.warehouse.spark.catalog.refreshTable(self.warehouse.qualified(self.name))
        return self.warehouse.read(self.name)
