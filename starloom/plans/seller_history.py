"""Seller address history (SCD Type 2). The nightly load keeps only the latest address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, isnull, struct

from starloom.functions.dates import parse_purchase_timestamp
from starloom.functions.text import is_non_empty
from starloom.operators.as_of import as_of_join
from starloom.operators.ordering import (
    OrderedGroups,
    next_value,
    position,
    previous_value,
)
from starloom.operators.relational import pushdown_barrier, first_per_group
from starloom.schemas import SELLER


def build_seller_history(raw: DataFrame) -> DataFrame:
    """Return one row per seller address version, effective from ``valid_from`` until ``valid_to``.

    Reverting to a previous address starts a new version. The current version has a null ``valid_to``.
    """
    address = struct(*SELLER.attributes)
    versions = (
        OrderedGroups.sort_many(
            _get_address_observations(raw, SELLER.attributes),
            ["seller_id"],
            ["known_at"],
        )
        .with_measures(last_address=previous_value(address))
        .where(~address.eqNullSafe(col("last_address")))
        .with_measures(version_no=position(), valid_to=next_value("known_at"))
    )
    return versions.rows().select(
        "seller_id",
        col("version_no").cast("int"),
        *SELLER.attributes,
        col("known_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def join_seller_address_as_of(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Join each message to its seller's city and state from ``raw`` as of the purchase time."""
    messages = feed.select(
        "feed_id", "seller_id", parse_purchase_timestamp().alias("purchased_at")
    ).distinct()
    history = _get_address_observations(raw, ["seller_city", "seller_state"])
    return as_of_join(messages, history, "seller_id", "purchased_at", "known_at")


def _get_address_observations(
    raw: DataFrame, address_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to one address per seller and ``known_at`` timestamp, keeping the first in ascending order."""
    known_at = pushdown_barrier(parse_purchase_timestamp()).alias("known_at")
    observations = raw.where(is_non_empty("seller_id")).select(
        "seller_id", known_at, *address_columns
    )
    sort_order = [asc_nulls_last(name) for name in address_columns]
    return first_per_group(
        observations.where(isnotnull("known_at")), ["seller_id", "known_at"], sort_order
    )
