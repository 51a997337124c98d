"""Build the five star tables from raw rows, and denormalize them into one wide table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.dates import calendar_columns, date_key, parse_purchase_date
from starloom.functions.text import is_non_empty
from starloom.operators.joins import lookup_all
from starloom.operators.ordering import with_surrogate_key
from starloom.operators.relational import align_to_schema
from starloom.plans.sales import get_latest_members, sales
from starloom.runtime.parallel import map_concurrently
from starloom.schemas import (
    CUSTOMER,
    DIMENSIONS,
    FACT_SALES,
    MEASURES,
    PRODUCT,
    SELLER,
    TIMESTAMP,
    Dimension,
)

# Star tables by name.
Star = Mapping[str, DataFrame]

# Smallest dimension first: each join replaces a string ID with a numeric key, so later shuffles move less data.
_JOIN_ORDER = (SELLER, PRODUCT, CUSTOMER)

KEYS_AND_IDS = tuple(
    name for dimension in DIMENSIONS for name in (dimension.key, dimension.natural_id)
)

_FLAT_COLUMNS = (
    "order_id",
    "full_date",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "product_id",
    "product_category_name",
    "product_category_name_eng",
    "seller_id",
    "seller_city",
    "seller_state",
    *MEASURES,
)


def build_dim_date(raw: DataFrame) -> DataFrame:
    """Return one row per distinct purchase date, without filling gaps. Malformed timestamps share one all-null row."""
    dates = (
        raw.where(is_non_empty(TIMESTAMP))
        .select(parse_purchase_date().alias("date"))
        .distinct()
    )
    return dates.withColumns(calendar_columns(col("date"))).drop("date")


def build_dimension(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest attributes per natural ID, with surrogate keys 1 to N in ascending ID order.

    A single new ID can shift all subsequent keys.
    """
    members = get_latest_members(raw, dimension).drop(TIMESTAMP)
    return align_to_schema(
        with_surrogate_key(members, [dimension.natural_id], dimension.key),
        dimension.schema,
    )


def build_dimensions(raw: DataFrame) -> Star:
    """Build all four dimensions."""
    keyed_dimensions = map_concurrently(
        raw.sparkSession, lambda dimension: build_dimension(raw, dimension), DIMENSIONS
    )
    return {
        "dim_date": build_dim_date(raw),
        **{dimension.table: df for dimension, df in keyed_dimensions.items()},
    }


def build_fact_sales(raw: DataFrame, dimensions: Star) -> DataFrame:
    """Return one row per sale, with surrogate keys in place of natural IDs. Undated sales have a null ``date_key``.

    Measures are copied unchanged. ``total_payment_value`` and ``review_score`` are order-level values, so
    summing them over this table counts an order once per line item.
    """
    natural_ids = [dimension.natural_id for dimension in DIMENSIONS]
    items = sales(raw).select(
        date_key(parse_purchase_date()).alias("date_key"),
        *natural_ids,
        "order_id",
        *MEASURES
    )
    key_lookups = {
        d.natural_id: dimensions[d.table].select(d.natural_id, d.key)
        for d in _JOIN_ORDER
    }
    return align_to_schema(lookup_all(items, key_lookups), FACT_SALES)


def select_from_star(star: Star, columns: Sequence[str]) -> DataFrame:
    """Select the given fact and dimension columns for each fact row, joining only the required dimensions."""
    fact = star["fact_sales"]
    join_keys = {
        **{d.table: d.key for d in reversed(_JOIN_ORDER)},
        "dim_date": "date_key",
    }
    lookups = {}
    for table, key in join_keys.items():
        selected_columns = [
            name for name in star[table].columns if name in columns and name != key
        ]
        if selected_columns:
            lookups[key] = star[table].select(key, *selected_columns)
    return lookup_all(fact, lookups, "left").select(*columns)


def denormalize_sales(star: Star) -> DataFrame:
    """Return every sale with its date, IDs, current attributes and measures, for tools that do not support joins."""
    return select_from_star(star, _FLAT_COLUMNS)
