"""Definitions shared by loads, reports and models: valid sales and current dimension attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from starloom.functions.dates import parse_purchase_date
from starloom.functions.text import is_non_empty
from starloom.operators.joins import lookup
from starloom.operators.relational import pushdown_barrier, latest_per_key
from starloom.schemas import PRODUCT, TIMESTAMP, Dimension

# Identifies a person, who may have several customer accounts.
BUYER_ID = "customer_unique_id"
# Reviews at or below this score count as negative.
LOW_SCORE = 2

# Rules that exclude a row from the fact table. Empty order IDs and empty or malformed timestamps are not rejected.
REJECT_RULES = {
    "no_order": "order_id IS NULL",
    "no_timestamp": f"{TIMESTAMP} IS NULL",
    "no_customer": "customer_id IS NULL OR customer_id = ''",
    "no_product": "product_id IS NULL OR product_id = ''",
    "no_seller": "seller_id IS NULL OR seller_id = ''",
}


def is_sale() -> Column:
    """Return a predicate that is true for rows matching no reject rule. It never evaluates to null."""
    return expr(
        " AND ".join(f"NOT ({condition})" for condition in REJECT_RULES.values())
    )


def sales(raw: DataFrame) -> DataFrame:
    """Return the rows valid for the fact table. Duplicates are kept: two units of a product are two identical rows."""
    return raw.where(is_sale())


def order_sales(raw: DataFrame) -> DataFrame:
    """Return the sales with a non-empty order ID."""
    return sales(raw).where(is_non_empty("order_id"))


def dated_sales(raw: DataFrame) -> DataFrame:
    """Return the sales with a parseable purchase date, added as ``sale_date``."""
    return (
        sales(raw)
        .withColumn("sale_date", pushdown_barrier(parse_purchase_date()))
        .where(isnotnull("sale_date"))
    )


def buyer_sales(raw: DataFrame) -> DataFrame:
    """Return the dated sales with a non-empty buyer ID."""
    return dated_sales(raw).where(is_non_empty(BUYER_ID))


def get_latest_members(
    raw: DataFrame, dimension: Dimension, through: str | None = None
) -> DataFrame:
    """Return the timestamp and attributes of the latest row per non-empty natural ID, whether or not it is a sale.

    Timestamps are compared as strings, so malformed values such as ``not-a-date`` rank as later than valid dates.
    Ties are broken by the attributes in order; those after ``through`` cannot affect earlier ones and are omitted.
    """
    attributes = dimension.attributes
    if through:
        attributes = attributes[: attributes.index(through) + 1]
    candidates = raw.where(is_non_empty(dimension.natural_id)).select(
        dimension.natural_id, *attributes, TIMESTAMP
    )
    return latest_per_key(candidates, dimension.natural_id, TIMESTAMP, attributes)


def get_current_attribute(
    raw: DataFrame, dimension: Dimension, attribute: str
) -> DataFrame:
    """Return each natural ID with the current value of one dimension attribute."""
    return get_latest_members(raw, dimension, through=attribute).select(
        dimension.natural_id, attribute
    )


def get_product_categories(raw: DataFrame) -> DataFrame:
    """Return each ``product_id`` with its current ``category``. Null and ``''`` are distinct categories."""
    return get_current_attribute(raw, PRODUCT, "product_category_name").toDF(
        "product_id", "category"
    )


def with_category(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the current ``category`` of each row's product."""
    return lookup(df, get_product_categories(raw), "product_id")
