"""Referential integrity and surrogate key checks for the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.functions.money import total
from starloom.functions.text import is_non_empty
from starloom.operators.ordering import OrderedGroups, running_sum
from starloom.operators.relational import union_all
from starloom.plans.sales import sales
from starloom.plans.star import Star, select_from_star
from starloom.quality.snapshots import count_row_occurrences
from starloom.schemas import DIMENSIONS, MEASURES

_KEYS_BY_TABLE = {
    "dim_date": "date_key",
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
}


def check_referential_integrity(
    fact_df: DataFrame, stars: Mapping[str, Star]
) -> DataFrame:
    """Count members, unused members and fact rows with null or orphaned keys, per star schema and dimension.

    The fact table is scanned once and pre-aggregated by key, so skewed keys add no extra cost.
    """
    fact_keys_df = fact_df.select(
        *(col(key).alias(table) for table, key in _KEYS_BY_TABLE.items())
    ).unpivot([], None, "dimension", "key")
    key_counts_df = fact_keys_df.groupBy("dimension", "key").agg(
        count("*").alias("facts")
    )
    # Placeholder rows list every dimension even if it and the fact table are empty, without affecting the counts.
    placeholder_df = fact_df.sparkSession.range(1).select(
        explode(lit(list(_KEYS_BY_TABLE))).alias("dimension")
    )
    references_df = union_all([key_counts_df, placeholder_df]).withColumn(
        "star", explode(lit(list(stars)))
    )
    member_dfs = [
        star[table]
        .select(
            lit(name).alias("star"),
            lit(table).alias("dimension"),
            col(key).alias("key"),
        )
        .where(isnotnull("key"))
        .withColumn("is_member", lit(True))
        for name, star in stars.items()
        for table, key in _KEYS_BY_TABLE.items()
    ]
    keys_df = (
        union_all([references_df, *member_dfs])
        .groupBy("star", "dimension", "key")
        .agg(total("facts").alias("facts"), (count("is_member") > 0).alias("is_member"))
    )
    is_member = col("is_member")
    fact_count = col("facts")
    return keys_df.groupBy("star", "dimension").agg(
        count_if(is_member).alias("members"),
        count_if(is_member & (fact_count == 0)).alias("unused_members"),
        total(when(isnull("key"), fact_count)).alias("null_key_facts"),
        total(when(isnotnull("key") & ~is_member, fact_count)).alias("orphan_facts"),
    )


def compare_with_extract(star: Star, raw_df: DataFrame) -> DataFrame:
    """Return one row counting the sales in the extract, in the star schema, and unmatched on either side.

    The star schema's natural keys are resolved through its dimensions. Unlike :func:`check_referential_integrity`,
    this therefore also detects surrogate keys that exist but point to the wrong member, e.g. after a partial load.
    """
    columns = [
        "order_id",
        *(dimension.natural_id for dimension in DIMENSIONS),
        *MEASURES,
    ]
    return count_row_occurrences(
        sales(raw_df).select(*columns), select_from_star(star, columns)
    ).agg(
        total("old_copies").alias("extract_sales"),
        total("new_copies").alias("star_sales"),
        total(F.abs(col("old_copies") - col("new_copies"))).alias("mismatched_sales"),
    )


def compute_key_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Map each natural key to its surrogate key in two extracts, and flag it as added, removed, moved or same.

    One sort of all natural keys yields both surrogate keys: each is a running count of the keys in its extract.
    """

    def get_natural_keys(raw_df: DataFrame) -> DataFrame:
        wide_df = raw_df.select(
            *(
                col(dimension.natural_id).alias(dimension.table)
                for dimension in DIMENSIONS
            )
        )
        return wide_df.unpivot([], None, "dimension", "natural_id").where(
            is_non_empty("natural_id")
        )

    in_old = col("old_copies") > 0
    in_new = col("new_copies") > 0
    numbered = OrderedGroups.sort(
        count_row_occurrences(get_natural_keys(old_df), get_natural_keys(new_df)),
        ["dimension"],
        ["natural_id"],
    ).with_measures(
        old_key=running_sum(in_old.cast("int")), new_key=running_sum(in_new.cast("int"))
    )
    return numbered.rows().select(
        "dimension",
        "natural_id",
        when(in_old, col("old_key").cast("int")).alias("old_key"),
        when(in_new, col("new_key").cast("int")).alias("new_key"),
        when(~in_old, "added")
        .when(~in_new, "removed")
        .when(col("old_key") == col("new_key"), "same")
        .otherwise("moved")
        .alias("status"),
    )
