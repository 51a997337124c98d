"""Create, rebuild and reset the stored star schema."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from starloom.plans.checks import row_counts
from starloom.plans.star import Star, build_dim_date, build_dimension, build_fact_sales
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import scratch_scope
from starloom.schemas import DIMENSIONS, STAR_TABLES
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DIMENSIONS_BY_TABLE = {dimension.table: dimension for dimension in DIMENSIONS}


def read_star(warehouse: Warehouse) -> Star:
    """Read the five star tables from the warehouse."""
    return {table: warehouse.read(table) for table in STAR_TABLES}


def ensure_star(warehouse: Warehouse) -> None:
    """Create any missing star tables, leaving existing ones unchanged."""
    for table, schema in STAR_TABLES.items():
        warehouse.create_table(table, schema)


def reset_star(warehouse: Warehouse) -> None:
    """Drop the star tables and their files, then recreate them empty. Other tables are unaffected."""
    for table in STAR_TABLES:
        warehouse.drop_table(table)
    ensure_star(warehouse)


def load_tables(
    warehouse: Warehouse,
    raw: DataFrame,
    tables: Collection[str],
    load_id: str | None = None,
) -> None:
    """Rebuild the given star tables from ``raw``, along with any dimensions whose surrogate keys they reference.

    All tables are staged before any is replaced, so a failure in the long-running staging phase leaves the
    existing tables intact. The dimensions are then swapped in before the fact table. Errors propagate, and
    rerunning the load is enough to recover.

    Retries with the same input may share a ``load_id``; different input needs a new one. If a previous attempt
    staged every table and none has been overwritten since, only the remaining swaps are performed.
    """
    required_tables = {
        *tables,
        *(_DIMENSIONS_BY_TABLE if "fact_sales" in tables else ()),
    }
    if unknown_tables := required_tables - STAR_TABLES.keys():
        raise ValueError(f"not star tables: {sorted(unknown_tables)}")

    pending_swaps = [table for table in STAR_TABLES if table in required_tables]
    if load_id and all(
        warehouse.built_by(table) == load_id for table in required_tables
    ):
        pending_swaps = [
            table for table in pending_swaps if warehouse.awaits_swap(table)
        ]
    else:
        _stage_tables(warehouse, raw, required_tables, load_id)
    for table in pending_swaps:
        warehouse.swap_in(table)
        log.info("replaced %s.%s", warehouse.database, table)


def rebuild_star(
    warehouse: Warehouse, raw: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Rebuild all five tables from ``raw`` using :func:`load_tables`, and return their stored row counts."""
    load_tables(warehouse, raw, STAR_TABLES, load_id)
    return row_counts(warehouse)


def _stage_tables(
    warehouse: Warehouse, raw: DataFrame, tables: set[str], load_id: str | None
) -> None:
    def stage_dimension(table: str) -> DataFrame:
        return warehouse.stage(
            table,
            (
                build_dimension(raw, _DIMENSIONS_BY_TABLE[table])
                if table in _DIMENSIONS_BY_TABLE
                else build_dim_date(raw)
            ),
        )

    with scratch_scope(warehouse.spark):
        dimensions = map_concurrently(
            warehouse.spark, stage_dimension, sorted(tables - {"fact_sales"})
        )
        if "fact_sales" in tables:
            warehouse.stage("fact_sales", build_fact_sales(raw, dimensions))
    if load_id:
        for table in tables:
            warehouse.mark_staged(table, load_id)
