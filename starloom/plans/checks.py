"""Row counts, metadata reports and data quality checks for the star schema."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, explode, lit, map_from_arrays, posexplode

from starloom.operators.relational import union_all
from starloom.schemas import STAR_TABLES
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class EmptyTableError(RuntimeError):
    """Raised when a table that must contain rows is empty."""

    def __init__(self, table: str):
        super().__init__(f"table {table} is empty")
        self.table = table


def require_row(df: DataFrame, table: str) -> Row:
    """Return any row, even an all-null one, without a full scan. Raise :class:`EmptyTableError` if there is none."""
    row = df.first()
    if row is None:
        raise EmptyTableError(table)
    return row


def verify_star(warehouse: Warehouse) -> None:
    """Check the star schema tables in load order, raising :class:`EmptyTableError` at the first empty one."""
    for table in STAR_TABLES:
        require_row(warehouse.read(table), table)
        log.info("%s.%s has rows", warehouse.database, table)


def verification_report(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``status`` (``OK`` or ``FAIL``) from :func:`verify_star`, up to the first failure."""
    tables = list(STAR_TABLES)
    statuses = ["OK"] * len(tables)
    try:
        verify_star(warehouse)
    except EmptyTableError as error:
        statuses[tables.index(error.table) :] = ["FAIL"]
    status_map = map_from_arrays(lit(tables[: len(statuses)]), lit(statuses))
    return warehouse.spark.range(1).select(
        explode(status_map).alias("table_name", "status")
    )


def row_counts(warehouse: Warehouse, tables: Iterable[str] = STAR_TABLES) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table. Defaults to the five star schema tables."""
    return union_all(_count_rows(warehouse.read(table), table) for table in tables)


def describe_star(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each star schema table in the database, with the table's row count."""

    def describe_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        column_names, data_types = (lit(list(values)) for values in zip(*df.dtypes))
        columns_df = _count_rows(df, table).select(
            "*", posexplode(map_from_arrays(column_names, data_types))
        )
        return columns_df.selectExpr(
            "table_name",
            "pos + 1 AS ordinal",
            "key AS column_name",
            "value AS data_type",
            "row_count",
        )

    return union_all(
        describe_table(table)
        for table in warehouse.table_names()
        if table in STAR_TABLES
    )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """List every table in the database with its ``kind`` (managed, external or view), column count and row count."""

    def summarize_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        table_type = warehouse.spark.catalog.getTable(
            warehouse.qualified(table)
        ).tableType
        metadata_cols = (
            lit(table_type.lower()).alias("kind"),
            lit(len(df.columns)).alias("column_count"),
        )
        return _count_rows(df, table).select("table_name", *metadata_cols, "row_count")

    return union_all(map(summarize_table, warehouse.table_names()))


def _count_rows(df: DataFrame, table: str) -> DataFrame:
    return df.select(lit(table).alias("table_name"), count("*").alias("row_count"))
