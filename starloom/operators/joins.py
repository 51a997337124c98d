"""Equi-joins that handle data skew, where a few keys account for most of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    grouping,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.operators.relational import union_all
from starloom.runtime.scratch import materialize, materialize_bucketed
from starloom.runtime.session import get_shuffle_partitions

# Minimum row count of a hot key. A key of this size appears about SAMPLE_HITS times in the sample.
HOT_KEY_ROWS = 50_000
SAMPLE_HITS = 50
# Keys outside the top 1,000 each hold less than 0.1% of the rows and are joined without salting.
MAX_SALTED_KEYS = 1_000
# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1_000
# Salts are hash-partitioned, so an even distribution requires several salts per task.
_SALTS_PER_TASK = 8
_ROW_WISE_OPERATORS = ("Project", "Filter", "Generate", "Union")

# Key column -> hot value -> salt count. Columns without hot values are omitted.
HotKeys = dict[str, dict[object, int]]


def pair_key(first: Column | str, second: Column | str) -> Column:
    """Build a composite join key from two non-null strings. The length prefix prevents collisions."""
    return concat(octet_length(first).cast("string"), lit(":"), first, second)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Return each key column's values that have too many rows for one task, including null, with their salt counts.

    Frequencies are estimated from a single sample. Estimation errors affect a join's load balance, never its result.
    """
    if not keys:
        return {}
    sample_df = rows.select(*keys).sample(min(1.0, SAMPLE_HITS / HOT_KEY_ROWS), seed=0)
    grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    grouped = sample_df.groupingSets([[key] for key in keys], *keys)
    counts_df = grouped.agg(grouping_key.alias("_key"), count("*").alias("_hits"))
    top_keys = (
        counts_df.where(col("_hits") >= SAMPLE_HITS)
        .orderBy(desc("_hits"))
        .take(MAX_SALTED_KEYS * len(keys))
    )
    hot: HotKeys = {}
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    for row in top_keys:
        hot.setdefault(row["_key"], {})[row[row["_key"]]] = _SALTS_PER_TASK * min(
            num_tasks, row["_hits"] // SAMPLE_HITS
        )
    return hot


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    hot: HotKeys,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join each table on its key, salting hot-key rows round-robin and replicating their matches for each salt.

    Salting by row position distributes even identical rows, which a content hash would not. Positions come from
    a scan, so a retried task assigns the same salts. Any other input is materialized first.
    """
    join = join_null_safe if null_safe else DataFrame.join
    if hot.keys() & tables.keys():
        scan_df = (
            rows
            if _has_deterministic_order(rows._jdf.queryExecution().optimizedPlan())
            else materialize(rows)
        )
        rows = scan_df.withColumn("_turn", monotonically_increasing_id())
    for key, table in tables.items():
        if key in hot:
            num_salts = _salt_count(col(key), hot[key])
            replicated_df = table.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            rows = join(
                rows.withColumn("_salt", col("_turn") % num_salts),
                replicated_df,
                [key, "_salt"],
                how,
            ).drop("_salt")
        else:
            rows = join(rows, table, [key], how)
    return rows.drop("_turn")


def lookup_all(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to lookup tables with few rows per key. ``tables`` maps each join key to its table.

    Tables that are small enough are broadcast. Otherwise ``rows`` is sampled for hot keys, which are salted.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    shuffle_keys = [key for key, table in tables.items() if not fits_broadcast(table)]
    lookup_dfs = {
        key: table if key in shuffle_keys else broadcast(table)
        for key, table in tables.items()
    }
    return salted_join(rows, lookup_dfs, hot_keys(rows, shuffle_keys), how, null_safe)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a single lookup table. See :func:`lookup_all`."""
    return lookup_all(rows, {key: table}, how, null_safe)


def lookup_small_batch(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup` for input that is usually much smaller than the table, such as a streaming micro-batch.

    If the batch's keys are small enough, they are broadcast to pre-filter the table, so only matches are transferred.
    """
    keys_df = rows.select(key)
    if fits_broadcast(keys_df) and not fits_broadcast(table):
        table = materialize(table.join(broadcast(keys_df.distinct()), key, "semi"))
    return lookup(rows, table, key, how)


def prepare_bucketed_join(
    rows: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Materialize scanned ``rows`` salted and bucketed by ``key``, and return a function that joins a table to them.

    Each call to that function shuffles only the table passed in.
    """
    hot_values = hot_keys(rows, [key]).get(key)
    num_buckets = min(
        get_shuffle_partitions(rows.sparkSession), rows.count() // HOT_KEY_ROWS + 1
    )
    if not hot_values:
        bucketed_df = materialize_bucketed(rows, [key], num_buckets)
        return lambda table: bucketed_df.join(table, key)
    num_salts = _salt_count(col(key), hot_values)
    keys = [key, "_salt"]
    bucketed_df = materialize_bucketed(
        rows.withColumn("_salt", monotonically_increasing_id() % num_salts),
        keys,
        num_buckets,
    )
    exploded_salt = explode(sequence(lit(0).cast("long"), num_salts - 1))
    return lambda table: bucketed_df.join(
        table.withColumn("_salt", exploded_salt), keys
    ).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join distinct rows on a key that may be skewed on both sides.

    The output for a skewed key is split into a grid of tiles, computed by separate tasks. Both inputs are
    read more than once.
    """
    keys_df = union_all(
        [
            left.select(key, lit(1).alias("_left")),
            right.select(key, lit(1).alias("_right")),
        ]
    )
    salt_counts = [
        ceil(count(side) / TILE_ROWS).alias(side) for side in ("_left", "_right")
    ]
    grid_sizes_df = materialize(
        keys_df.groupBy(key).agg(*salt_counts).where(col("_left") * col("_right") > 1)
    )
    if grid_sizes_df.isEmpty():
        return left.join(right, key)

    tile_keys = [key, "_left", "_right"]

    def assign_tiles(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        joined_df = lookup(rows, grid_sizes_df, key, "left").fillna(
            1, [salt_col, other_salt_col]
        )
        salted_df = joined_df.withColumn(
            salt_col, pmod(xxhash64(*rows.columns), col(salt_col))
        )
        replicated_df = salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )
        # An explicit partition count stops AQE from coalescing tiles, which are small only before the join.
        return replicated_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *tile_keys
        )

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left"), tile_keys)
        .drop("_left", "_right")
    )


def _has_deterministic_order(plan) -> bool:
    """Return whether a logical plan has only scans and row-wise operators, making each task's output repeatable."""
    children = plan.children()
    child_plans = [children.apply(i) for i in range(children.size())]
    return not child_plans or (
        plan.nodeName() in _ROW_WISE_OPERATORS
        and all(map(_has_deterministic_order, child_plans))
    )


def _salt_count(key: Column, salt_counts: Mapping[object, int]) -> Column:
    hot_values = [value for value in salt_counts if value is not None]
    num_salts = when(key.isNull(), salt_counts.get(None, 1))
    if hot_values:
        counts_by_value = map_from_arrays(
            lit(hot_values), lit([salt_counts[value] for value in hot_values])
        )
        num_salts = num_salts.when(key.isin(hot_values), counts_by_value[key])
    return num_salts.otherwise(1)
