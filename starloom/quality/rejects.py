"""Identify the rows rejected by the fact load and reconcile the load against the extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit, when

from starloom.functions.dates import (
    month_key,
    month_key_of_date_key,
    parse_purchase_date,
)
from starloom.functions.money import cents, total
from starloom.operators.relational import union_all
from starloom.plans.sales import REJECT_RULES, is_sale
from starloom.runtime.scratch import materialize


class ReconciliationError(RuntimeError):
    """Raised when the stored fact table and the rejected rows do not add up to the extract."""


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that are not valid sales, listing every violated rule in ``reasons``."""
    reasons = concat_ws(
        ",", *(when(expr(condition), name) for name, condition in REJECT_RULES.items())
    )
    return raw_df.where(~is_sale()).withColumn("reasons", reasons)


def reconcile_load(raw_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return monthly row counts and revenue for the extract, the stored fact table and the rejected rows.

    Raises :class:`ReconciliationError` if any month's extract totals differ from the fact plus rejected totals.
    """

    def select_entries(df: DataFrame, month: Column, status: Column) -> DataFrame:
        return df.select(
            month.alias("month_key"),
            status.alias("kind"),
            cents("item_revenue").alias("cents"),
        )

    entries_df = union_all(
        [
            select_entries(
                raw_df,
                month_key(parse_purchase_date()),
                when(is_sale(), "accepted").otherwise("rejected"),
            ),
            select_entries(fact_df, month_key_of_date_key(), lit("stored")),
        ]
    )
    status = col("kind")
    source_filters = {
        "raw": status != "stored",
        "fact": status == "stored",
        "rejected": status == "rejected",
    }
    monthly_df = materialize(
        entries_df.groupBy("month_key").agg(
            *(
                count_if(condition).alias(f"{source}_rows")
                for source, condition in source_filters.items()
            ),
            *(
                total(when(condition, col("cents"))).alias(f"{source}_cents")
                for source, condition in source_filters.items()
            ),
        )
    )
    mismatch = monthly_df.where(
        "raw_rows <> fact_rows + rejected_rows OR raw_cents <> fact_cents + rejected_cents"
    ).first()
    if mismatch:
        raise ReconciliationError(
            f"month {mismatch.month_key} does not balance: {mismatch.asDict()}"
        )
    return monthly_df
