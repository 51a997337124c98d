"""Trace data lineage from the star schema back to the source extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
)

from starloom.functions.dates import calendar_columns, parse_purchase_date
from starloom.functions.text import empty_as_null, is_non_empty
from starloom.operators.joins import lookup_all
from starloom.operators.ordering import with_surrogate_key
from starloom.operators.relational import latest_per_key, union_all
from starloom.plans.star import Star
from starloom.runtime.parallel import map_concurrently
from starloom.schemas import DIMENSIONS, TIMESTAMP, Dimension


def trace_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Return the row count and calendar columns for each ``date_text``, the date part of a non-empty timestamp."""
    by_date_text = raw_df.where(is_non_empty(TIMESTAMP)).groupBy(
        substring(TIMESTAMP, 1, 10).alias("date_text")
    )
    return by_date_text.agg(count("*").alias("row_count")).withColumns(
        calendar_columns(parse_purchase_date("date_text"))
    )


def trace_member_lineage(raw_df: DataFrame) -> DataFrame:
    """Return each dimension member's surrogate key with its source row's timestamp and order ID (lowest on ties)."""

    def trace_dimension(dimension: Dimension) -> DataFrame:
        natural_id = dimension.natural_id
        valid_df = raw_df.where(is_non_empty(natural_id))
        latest_df = latest_per_key(
            valid_df, natural_id, TIMESTAMP, [*dimension.attributes, "order_id"]
        )
        members_df = latest_df.select(
            col(natural_id).alias("natural_id"), TIMESTAMP, "order_id"
        )
        keyed_df = with_surrogate_key(members_df, ["natural_id"], "member_key")
        return keyed_df.select(
            lit(dimension.table).alias("dimension"), "member_key", *members_df.columns
        )

    return union_all(
        map_concurrently(raw_df.sparkSession, trace_dimension, DIMENSIONS).values()
    )


def compute_load_funnel(raw_df: DataFrame, dimensions: Star | None = None) -> DataFrame:
    """Count the rows that each filter and join of the fact load would drop and retain.

    If ``dimensions`` is omitted, assume they are built from ``raw_df``. They would then contain every non-empty
    natural key, so no join is needed.
    """
    if dimensions is None:
        joined_df = raw_df.withColumns(
            {d.key: empty_as_null(d.natural_id) for d in DIMENSIONS}
        )
    else:
        key_lookups = {
            d.natural_id: dimensions[d.table].select(d.natural_id, d.key)
            for d in DIMENSIONS
        }
        joined_df = lookup_all(raw_df, key_lookups, "left")
    required_columns = {
        "has_order": "order_id",
        "has_timestamp": TIMESTAMP,
        **{f"in_{d.table}": d.key for d in DIMENSIONS},
    }
    steps, is_retained = [], lit(True)
    for step_no, (step, column) in enumerate(required_columns.items(), 1):
        is_dropped = is_retained & isnull(column)
        is_retained = is_retained & isnotnull(column)
        counts = (
            count_if(is_dropped).alias("rows_dropped"),
            count_if(is_retained).alias("rows_left"),
        )
        steps.append(
            struct(lit(step_no).alias("step_no"), lit(step).alias("step"), *counts)
        )
    return joined_df.agg(array(*steps).alias("steps")).select(inline("steps"))
