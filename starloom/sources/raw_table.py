"""Register the extract's text files in the catalog as an unmanaged raw table.

``raw_lines`` is an external text table over their directory, and ``raw_orders`` is a view that parses it.
"""

from pyspark.sql import DataFrame

from starloom.runtime import files
from starloom.schemas import RAW_ORDERS
from starloom.sources.delimited import data_lines, parse_lines, typed_columns_sql
from starloom.sources.warehouse import Warehouse, to_sql_literal

RAW_TABLE = "raw_orders"
LINES_TABLE = "raw_lines"

# A persistent view must be plain SQL, which can only identify a header line by read order. Two scans of the same
# table assign the same line IDs, so one finds each file's first ID and the other excludes those lines. Only one ID
# per file is shuffled and broadcast, which is smaller than the file listing the query already holds.
_PARSED_LINES_SQL = """
    SELECT {columns}
    FROM (
        SELECT /*+ BROADCAST(first_lines) */ split(value, ',') AS fields
        FROM (SELECT value, monotonically_increasing_id() AS line FROM {lines})
        ANTI JOIN (
            SELECT min(if(split_start = 0, line, NULL)) AS line
            FROM (
                SELECT _metadata.file_path, _metadata.file_block_start AS split_start,
                       monotonically_increasing_id() AS line
                FROM {lines}
            )
            GROUP BY file_path
        ) first_lines USING (line)
    )
"""


def declare_raw_table(warehouse: Warehouse, source_dir: str) -> None:
    """Register the raw table over the files under ``source_dir``, replacing any existing definition."""
    drop_raw_table(warehouse)
    lines_table = warehouse.qualified(LINES_TABLE)
    warehouse.spark.sql(
        f"CREATE TABLE {lines_table} (value STRING) USING text OPTIONS (recursiveFileLookup 'true') "
        f"LOCATION {to_sql_literal(files.qualified(warehouse.spark, source_dir))}"
    )
    view_sql = _PARSED_LINES_SQL.format(
        columns=", ".join(typed_columns_sql(RAW_ORDERS)), lines=lines_table
    )
    warehouse.spark.sql(f"CREATE VIEW {warehouse.qualified(RAW_TABLE)} AS {view_sql}")


def drop_raw_table(warehouse: Warehouse) -> None:
    """Drop the raw table from the catalog without deleting its files."""
    warehouse.spark.sql(f"DROP VIEW IF EXISTS {warehouse.qualified(RAW_TABLE)}")
    warehouse.drop_table(LINES_TABLE)


def scan_raw_table(warehouse: Warehouse) -> DataFrame:
    """Read the raw table in one scan instead of the view's two. Fetching the first row reads only one split."""
    return parse_lines(data_lines(warehouse.read(LINES_TABLE)).select("line_text"))
