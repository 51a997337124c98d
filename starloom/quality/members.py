"""Detect ambiguous and fill missing dimension attributes, which come from each natural key's latest row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.dates import parse_purchase_date
from starloom.functions.text import empty_as_null, is_non_empty
from starloom.operators.joins import lookup
from starloom.operators.relational import first_per_group, union_all
from starloom.plans.sales import get_latest_members
from starloom.runtime.scratch import materialize
from starloom.schemas import DIMENSIONS, PRODUCT, TIMESTAMP, Dimension

_LOCAL_NAME, _ENGLISH_NAME = PRODUCT.attributes


def find_ambiguous_members(raw_df: DataFrame) -> DataFrame:
    """Return members whose latest rows have conflicting attributes, or whose invalid timestamp outranks a valid one."""
    stats_df = union_all(
        _compute_latest_row_stats(raw_df, dimension) for dimension in DIMENSIONS
    )
    return stats_df.where("tied_versions > 1 OR hides_dated_row")


def fill_translations(raw_df: DataFrame) -> DataFrame:
    """Return each product's English category name, falling back to the category's most frequent translation."""
    counts_df = (
        raw_df.where(is_non_empty(_LOCAL_NAME) & is_non_empty(_ENGLISH_NAME))
        .groupBy(_LOCAL_NAME, _ENGLISH_NAME)
        .count()
    )
    most_frequent_df = first_per_group(
        counts_df, [_LOCAL_NAME], [desc("count"), _ENGLISH_NAME]
    )
    translations_df = materialize(
        most_frequent_df.select(_LOCAL_NAME, col(_ENGLISH_NAME).alias("usual_name"))
    )
    origin = (
        when(is_non_empty(_ENGLISH_NAME), "own")
        .when(isnotnull("usual_name"), "lookup")
        .otherwise("none")
    )
    return lookup(
        get_latest_members(raw_df, PRODUCT), translations_df, _LOCAL_NAME, "left"
    ).select(
        "product_id",
        _LOCAL_NAME,
        coalesce(empty_as_null(_ENGLISH_NAME), "usual_name").alias("english_name"),
        origin.alias("origin"),
    )


def _compute_latest_row_stats(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the attribute versions tied at each natural key's latest timestamp.

    Also flags keys whose latest timestamp is unparseable although another row has a valid date.
    Uses aggregations instead of a window rank because the number of tied rows is unbounded.
    """
    natural_id = dimension.natural_id
    has_valid_date = bool_or("dated").alias("dated")
    members_df = (
        raw_df.where(is_non_empty(natural_id))
        .withColumn("dated", isnotnull(parse_purchase_date()))
        .groupBy(natural_id, *dimension.attributes)
        .agg(F.max(TIMESTAMP).alias("last_seen"), has_valid_date)
        .groupBy(natural_id, "last_seen")
        .agg(count("*").alias("versions"), has_valid_date)
        .groupBy(natural_id)
        .agg(F.max(struct("last_seen", "versions")).alias("latest"), has_valid_date)
    )
    return members_df.select(
        lit(dimension.table).alias("dimension"),
        col(natural_id).alias("natural_id"),
        col("latest.last_seen").alias("latest_timestamp"),
        col("latest.versions").alias("tied_versions"),
        (col("dated") & isnull(parse_purchase_date("latest.last_seen"))).alias(
            "hides_dated_row"
        ),
    )
