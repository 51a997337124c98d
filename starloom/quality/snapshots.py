"""Diff two full extracts. Rows have no primary key, so they are compared as multisets: duplicates match one to one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from starloom.operators.relational import union_all


def count_row_occurrences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per input as ``old_copies`` and ``new_copies``. Nulls compare equal."""
    combined_df = union_all(
        [
            old_df.withColumn("is_new", lit(False)),
            new_df.withColumn("is_new", lit(True)),
        ]
    )
    return combined_df.groupBy(*old_df.columns).agg(
        count_if(~col("is_new")).alias("old_copies"),
        count_if("is_new").alias("new_copies"),
    )


def find_changed_orders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the orders that were inserted, deleted or changed, with counts of rows removed and added."""
    count_delta = col("new_copies") - col("old_copies")
    orders_df = (
        count_row_occurrences(old_df, new_df)
        .groupBy("order_id")
        .agg(
            F.sum("old_copies").alias("old_rows"),
            F.sum("new_copies").alias("new_rows"),
            F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
            F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
        )
    )
    status = (
        when(col("old_rows") == 0, "inserted")
        .when(col("new_rows") == 0, "deleted")
        .otherwise("changed")
    )
    return orders_df.where("rows_removed + rows_added > 0").select(
        "order_id",
        status.alias("status"),
        "old_rows",
        "new_rows",
        "rows_removed",
        "rows_added",
    )
