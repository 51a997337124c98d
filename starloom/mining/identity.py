"""Identity resolution for customer accounts linked transitively by shared person ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starloom.functions.text import empty_as_null, is_non_empty
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.plans.sales import BUYER_ID
from starloom.runtime.scratch import materialize


def resolve_identities(raw: DataFrame) -> DataFrame:
    """Return each account with its group's minimum account id (``group_id``), account count and person count.

    Each account is first mapped to its minimum person id. Only accounts with multiple persons produce edges,
    so connected components runs on a small fraction of the full graph.
    """
    valid_rows = raw.where(is_non_empty("customer_id"))
    links = materialize(
        valid_rows.select(
            "customer_id", empty_as_null(BUYER_ID).alias("person")
        ).distinct()
    )
    by_account = links.groupBy("customer_id")
    accounts = materialize(
        by_account.agg(
            F.min("person").alias("node"), (count("person") > 1).alias("is_shared")
        )
    )
    edges = (
        lookup(links, accounts.where("is_shared"), "customer_id")
        .select("node", "person")
        .toDF("a", "b")
    )
    labels = connected_components(edges)

    labelled = lookup(accounts, labels, "node", "left")
    account_components = materialize(
        labelled.select("customer_id", coalesce("component", "node").alias("component"))
    )
    groups = (
        account_components.groupBy("component")
        .agg(F.min("customer_id").alias("group_id"), count("*").alias("accounts"))
        .join(
            labels.groupBy("component").agg(count("*").alias("persons")),
            "component",
            "left",
        )
        .fillna(1, ["persons"])
    )
    # An account without a person has a null component, which matches no group.
    return lookup(account_components, groups, "component", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("accounts", lit(1)).alias("accounts"),
        coalesce("persons", lit(0)).alias("persons"),
    )
