"""Measure per-column distribution drift between two extracts.

Columns are loaded by position, so swapped columns or a change of unit raise no error, but do show up as large drift.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from starloom.functions.text import empty_as_null
from starloom.operators.ordering import OrderedGroups, running_sum
from starloom.operators.relational import union_all

_SIDES = ("old", "new")


def compute_column_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each string or numeric column's missing-value rate per extract and its distribution ``distance``.

    Null and ``''`` count as missing. The distance is computed exactly over non-missing values and ranges from 0 to 1:
    Kolmogorov-Smirnov for numeric columns and total variation for strings. It is null if either extract has no values
    in the column. The missing-value rate is null for an empty extract.
    """
    string_columns = [name for name, dtype in old_df.dtypes if dtype == "string"]
    numeric_columns = [name for name in old_df.columns if name not in string_columns]
    combined = union_all(
        df.withColumn("side", lit(side)) for side, df in zip(_SIDES, (old_df, new_df))
    )
    combined = combined.withColumns(
        {name: empty_as_null(name) for name in string_columns}
    )
    count_rows = (
        combined.groupBy("side").agg(count("*"), *map(count, old_df.columns)).collect()
    )
    counts_by_side = dict.fromkeys(_SIDES, [0] * (1 + len(old_df.columns))) | {
        side: counts for side, *counts in count_rows
    }

    def non_null_count(side: str) -> Column:
        return map_from_arrays(lit(old_df.columns), lit(counts_by_side[side][1:]))[
            col("column_name")
        ]

    def proportion_diff(old_count: str, new_count: str) -> Column:
        return F.abs(
            try_divide(old_count, non_null_count("old"))
            - try_divide(new_count, non_null_count("new"))
        )

    sorted_counts = OrderedGroups.sort(
        _count_values(combined, numeric_columns, "double"), ["column_name"], ["value"]
    )
    cumulative_counts = sorted_counts.with_measures(
        old_so_far=running_sum("old"), new_so_far=running_sum("new")
    ).rows()
    total_variation = F.sum(proportion_diff(*_SIDES)) / 2
    distances = [
        cumulative_counts.groupBy("column_name").agg(
            F.max(proportion_diff("old_so_far", "new_so_far")).alias("distance")
        ),
        _count_values(combined, string_columns, "string")
        .groupBy("column_name")
        .agg(total_variation.alias("distance")),
    ]
    columns_df = old_df.sparkSession.range(1).select(
        explode(lit(old_df.columns)).alias("column_name")
    )
    missing_rates = {
        side: try_divide(
            counts_by_side[side][0] - non_null_count(side), lit(counts_by_side[side][0])
        )
        for side in _SIDES
    }
    return columns_df.join(union_all(distances), "column_name", "left").select(
        "column_name",
        *(rate.alias(f"{side}_missing_share") for side, rate in missing_rates.items()),
        # Clamp to 1, since floating-point rounding can push a sum of proportions slightly above it.
        when(col("distance") > 1, 1.0).otherwise(col("distance")).alias("distance"),
    )


def _count_values(combined: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    value_map = create_map(
        *(part for name in columns for part in (lit(name), name))
    ).cast(f"map<string, {dtype}>")
    unpivoted = combined.select(
        "side", explode(value_map).alias("column_name", "value")
    ).where(isnotnull("value"))
    counts = (count_if(col("side") == side).alias(side) for side in _SIDES)
    return unpivoted.groupBy("column_name", "value").agg(*counts)
