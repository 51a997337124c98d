"""Exact order statistics from a histogram, without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from starloom.operators.ordering import OrderedGroups, group_sum, running_sum

GROUP_SIZE = "_group_size"


def quantile_position(numerator: int, denominator: int) -> Column:
    """Return the rank ``ceil(n * numerator / denominator)`` for a group of n values, using integer arithmetic."""
    return expr(f"({GROUP_SIZE} * {numerator} + {denominator - 1}) div {denominator}")


def order_statistics(
    df: DataFrame, group_by: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with the value at each named rank, sorting ascending and ignoring nulls.

    Ranks are 1-based and may reference the group's value count through the ``GROUP_SIZE`` column.
    """
    histogram_df = df.where(isnotnull(value_col)).groupBy(*group_by, value_col).count()
    ordered = OrderedGroups.sort(histogram_df, group_by, [value_col])
    cumulative_df = ordered.with_measures(
        _reached=running_sum("count"), **{GROUP_SIZE: group_sum("count")}
    ).rows()
    agg_exprs = [
        F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return cumulative_df.groupBy(*group_by).agg(*agg_exprs)


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median as ``output_col``, averaging the two middle values when the count is even."""
    middle_ranks = {
        "_lower": quantile_position(1, 2),
        "_upper": expr(f"{GROUP_SIZE} div 2 + 1"),
    }
    stats_df = order_statistics(df, group_by, value_col, middle_ranks)
    return stats_df.select(
        *group_by, ((col("_lower") + col("_upper")) / 2).alias(output_col)
    )
