"""End-to-end landing and read queries over the tables in a data directory. Files are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.runtime.scratch import new_folder
from starloom.sources.delimited import parse_quoted_lines, read_data_lines, read_extract
from starloom.sources.inputs import extract_lines, prior_orders, raw_orders
from starloom.sources.landing import land_in_scratch, land_rows
from starloom.sources.raw_table import RAW_TABLE, declare_raw_table, drop_raw_table
from starloom.sources.warehouse import Warehouse


def land_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the prior extract, overwrite it with the current one, and read the landing directory back."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = new_folder(spark, "landing")
    for read_orders in (prior_orders, raw_orders):
        warehouse.overwrite(
            "unlanded_rows", land_rows(read_orders(spark, data_dir), landing_dir)
        )
    return read_extract(spark, landing_dir, numerals_only=False)


def read_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract files into typed rows using lenient parsing."""
    return read_extract(spark, land_in_scratch(extract_lines(spark, data_dir)))


def read_extract_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract files using quote-aware parsing, and quarantine malformed lines."""
    parsed = parse_quoted_lines(
        read_data_lines(spark, land_in_scratch(extract_lines(spark, data_dir)))
    )
    Warehouse.scratch(spark).overwrite("malformed_lines", parsed.malformed)
    return parsed.rows.drop("file_name")


def register_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw table over the extract files, drop and re-register it, and count its rows."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = land_in_scratch(extract_lines(spark, data_dir))
    declare_raw_table(warehouse, landing_dir)
    drop_raw_table(warehouse)
    declare_raw_table(warehouse, landing_dir)
    return warehouse.read(RAW_TABLE).agg(count("*").alias("total_rows"))
