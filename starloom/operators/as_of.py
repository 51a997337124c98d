"""As-of join: match each row to the latest record for its key at or before its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, xxhash64

from starloom.operators.ordering import OrderedGroups, previous_value
from starloom.operators.relational import union_all


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    probe_time_col: str,
    history_time_col: str,
) -> DataFrame:
    """Join each probe row to the non-key columns of its key's latest ``history`` row at or before its time.

    ``history`` must be unique by key and time. Probes with no match, a null key or a null time are kept, with
    nulls. Both inputs are unioned into one timeline, so the cost is a sort rather than a many-to-many join.
    """
    value_cols = [name for name in history.columns if name != key]
    timeline = union_all(
        [
            history.dropna(subset=[key, history_time_col]).select(
                key,
                col(history_time_col).alias("_time"),
                struct(*value_cols).alias("_known"),
            ),
            probes.withColumns(
                {"_time": col(probe_time_col), "_probe": xxhash64(*probes.columns)}
            ),
        ]
    )
    # History rows sort first on time ties because their _probe is null. The hash lets tied probes span slices.
    ordered = OrderedGroups.sort_many(timeline, [key], ["_time", "_probe"])
    matched = ordered.with_measures(_match=previous_value("_known")).rows()
    return matched.where(isnotnull("_probe")).select(*probes.columns, "_match.*")
