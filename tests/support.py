"""Helpers for building small test inputs and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators import joins
from starloom.schemas import EXTRACT_LINES, ORDER_FEED, RAW_ORDERS
from starloom.sqlspec import with_definitions

INPUT_TABLES = {
    "raw_orders": RAW_ORDERS,
    "prior_orders": RAW_ORDERS,
    "extract_lines": EXTRACT_LINES,
    "order_feed": ORDER_FEED,
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def item(order_id="o1", at="2024-01-01 10:00:00", **columns):
    """Build a raw order row whose default values form a valid sale."""
    ids = {
        "customer_unique_id": "u1",
        "customer_id": "c1",
        "product_id": "p1",
        "seller_id": "s1",
    }
    return {"order_id": order_id, "order_purchase_timestamp": at, **ids, **columns}


def make_message(feed_id, sent_at, *args, **columns):
    return {
        "feed_id": feed_id,
        "sent_at": datetime.fromisoformat(sent_at),
        **item(*args, **columns),
    }


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_df(spark, rows):
    return make_df(spark, rows, RAW_ORDERS)


def make_feed_df(spark, rows):
    return make_df(spark, rows, ORDER_FEED)


def write_tables(data_dir, **rows_by_table):
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table, schema in INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), to_arrow_schema(schema)),
            f"{data_dir}/{table}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(rows, *columns):
    """Return the rows of a DataFrame or list as sorted tuples, nulls first."""
    if not isinstance(rows, list):
        rows = rows.select(*columns or "*").collect()

    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.8e}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_duckdb_query(data_dir, statement):
    """Run a DuckDB statement and return its rows. The statement may reference the shared SQL definitions."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_definitions(statement)).fetchall()


def assert_matches_sql(result_df, statement, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes]
        assert columns == list(zip(expected.columns, map(str, expected.types))), columns
        assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffled_scans(df):
    """Return the catalog tables that are shuffled before a join filters them, ignoring single-batch scans."""

    def is_single_batch_scan(scan):
        return re.search(
            r"(?<!NOT )\(batch_id#\w+ = ", scan.partitionFilters().toString()
        )

    def iter_scans(node, is_shuffled):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from iter_scans(node.initialPlan(), is_shuffled)
        elif (
            is_shuffled
            and re.fullmatch(r"Scan (orc|parquet) \S+", name)
            and not is_single_batch_scan(node)
        ):
            yield name.rpartition(".")[2]
        for i in range(children.size()):
            yield from iter_scans(
                children.apply(i),
                name == "Exchange" or (is_shuffled and "Join" not in name),
            )

    return list(iter_scans(df._jdf.queryExecution().executedPlan(), False))


def collect_scan_metrics(df):
    """Execute a DataFrame and return its file scans as (table or format, rows read). Reused exchanges add no scans."""

    def iter_scans(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from iter_scans(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_scans(node.plan())
        elif re.match(r"Scan (orc|parquet)", name) and (
            row_count := node.metrics().apply("numOutputRows").value()
        ):
            yield name.split()[-1].rpartition(".")[2], row_count
        for i in range(children.size()):
            yield from iter_scans(children.apply(i))

    df.collect()
    return list(iter_scans(df._jdf.queryExecution().executedPlan()))


@contextmanager
def scans_of_writes():
    """Record the :func:`collect_scan_metrics` result for each DataFrame write in the block."""
    scans_per_write = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        scans_per_write.append(collect_scan_metrics(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield scans_per_write


@contextmanager
def crash_after(target, method_name, num_calls=1):
    """Patch a method to raise after completing ``num_calls`` calls, and assert that the block fails with that error."""
    original = getattr(target, method_name)
    results = []

    def crashing_wrapper(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        if len(results) >= num_calls:
            raise OSError("simulated crash")
        return result

    with patch.object(target, method_name, crashing_wrapper), pytest.raises(
        OSError, match="simulated crash"
    ):
        yield


def read_stored_files(location):
    """Return the contents of each data file under a local directory, keyed by path."""
    paths = Path(urlparse(str(location)).path).rglob("*")
    return {
        path: path.read_bytes()
        for path in paths
        if path.is_file() and path.name[0] not in "._"
    }


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def plans_for_large_inputs(spark):
    """Force large-input code paths on small inputs: no broadcast joins, many partitions, salted keys and tiling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), patch.multiple(
        joins, HOT_KEY_ROWS=20, SAMPLE_HITS=20, TILE_ROWS=7
    ):
        yield


def _close(found, expected):
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
