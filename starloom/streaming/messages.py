"""Deduplicate feed messages, regardless of how often or how late they are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp


def count_deliveries(stream_df: DataFrame) -> DataFrame:
    """Return each batch's distinct rows with a running ``deliveries`` count and an ``is_first`` flag for new rows.

    Uses an aggregation instead of ``dropDuplicates`` so that heavily duplicated rows are combined before the
    shuffle. In a streaming query, ``current_timestamp`` is the batch timestamp, which is stable across retries.
    """
    is_first = F.min("batch_time") == F.max("batch_time")
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*stream_df.columns).agg(
        count("*").alias("deliveries"), is_first.alias("is_first")
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it."""
    return count_deliveries(stream_df).where("is_first").select(*stream_df.columns)
