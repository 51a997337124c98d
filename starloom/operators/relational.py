"""Common relational helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    desc_nulls_last,
    explode,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in schema order, because inserts resolve columns by position."""
    return df.select(*schema.names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def digest(df: DataFrame) -> str:
    """Return an order-independent checksum made up of the row count and the sum of the row hashes."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38)")
    row_count, hash_sum = (
        df.select(row_hash.alias("hash")).agg(count("*"), F.sum("hash")).first()
    )
    return f"{row_count}x{int(hash_sum or 0) % 2**64:016x}"


def pushdown_barrier(col: Column) -> Column:
    """Wrap an expression to block predicate pushdown when the new column is filtered next.

    Spark would inline a plain expression into the filter and evaluate it twice, but it cannot push the filter
    through a generator.
    """
    return explode(array(col))


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in column ``place``.

    Spark plans this filter as a group limit on both sides of the shuffle. Each input task therefore shuffles
    at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(place, row_number).where(F.col(place) <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_per_group(df, group_by, order_by, 1, place="_place").drop("_place")


def latest_order(recency_col: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``recency_col`` descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [desc_nulls_last(recency_col), *map(asc_nulls_last, tiebreakers)]


def latest_per_key(
    df: DataFrame, key: str, recency_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key. A key whose ``recency_col`` is always null still keeps one row."""
    return first_per_group(df, [key], latest_order(recency_col, tiebreakers))
