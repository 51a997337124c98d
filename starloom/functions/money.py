"""Monetary amounts as integer cents, so that sums are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def cents(col_name: str) -> Column:
    """Convert an amount to cents, rounding half away from zero; null if the result can't be cast to BIGINT."""
    return F.round(col(col_name) * 100).try_cast("bigint")


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_amounts(*col_names: str) -> list[Column]:
    """Aggregate each column with :func:`total`, keeping its original name."""
    return [total(col_name).alias(col_name) for col_name in col_names]
