"""Nightly ETL job: ingest the source text files, then rebuild and verify the star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.checks import require_row, verify_star
from starloom.plans.refresh import ensure_star, rebuild_star
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.landing import land_lines, land_repartitioned
from starloom.sources.raw_table import RAW_TABLE, declare_raw_table, scan_raw_table
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_landing_folder(warehouse: Warehouse) -> str:
    """Return the path of the landing folder that holds the warehouse's latest extract."""
    return f"{warehouse.location}/landing"


def run_nightly_load(
    spark: SparkSession, source: str | DataFrame, database: str, location: str
) -> dict[str, int]:
    """Land an extract, rebuild and verify the star schema, and return the row count of each table.

    ``source`` is the path to an input file or folder, or a DataFrame of lines with columns ``file_name``,
    ``line_no`` and ``line_text``. The job is idempotent.
    """
    warehouse = Warehouse.open(spark, database, location)
    if isinstance(source, str):
        land_repartitioned(spark, source, get_landing_folder(warehouse))
    else:
        land_lines(source, get_landing_folder(warehouse))
    return load_in_place(spark, get_landing_folder(warehouse), database, location)


def load_in_place(
    spark: SparkSession, raw_folder: str, database: str, location: str
) -> dict[str, int]:
    """Rebuild the star schema from the text files in ``raw_folder``, verify it, and return its row counts.

    The files are read in place and are never copied or modified. Files outside ``location`` remain after the
    database is dropped.
    """
    warehouse = Warehouse.open(spark, database, location)
    counts = load_extract(warehouse, raw_folder)
    verify_star(warehouse)
    return counts


def load_extract(warehouse: Warehouse, raw_folder: str) -> dict[str, int]:
    """Register the raw table over a folder, rebuild the star schema from it, and return the row count of each table.

    An empty extract raises :class:`EmptyTableError` before any star schema table is modified.
    """
    declare_raw_table(warehouse, raw_folder)
    sample_row = require_row(scan_raw_table(warehouse).select("order_id"), RAW_TABLE)
    log.info("%s has rows, such as one of order %r", RAW_TABLE, sample_row.order_id)
    ensure_star(warehouse)
    with scratch_scope(warehouse.spark):
        # Parsing is the most expensive step, so do it once; each table load then reads only the columns it needs.
        raw_df = materialize(scan_raw_table(warehouse).drop("cust_city", "cust_state"))
        counts = dict(rebuild_star(warehouse, raw_df).collect())
    for table, count in counts.items():
        log.info("%s.%s holds %d rows", warehouse.database, table, count)
    return counts
