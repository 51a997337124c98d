"""Data quality and cleansing queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.refresh import load_tables
from starloom.plans.star import build_dimensions, build_fact_sales
from starloom.quality import (
    amounts,
    drift,
    extract,
    integrity,
    lineage,
    members,
    rejects,
    snapshots,
    towns,
)
from starloom.sources.delimited import read_data_lines
from starloom.sources.inputs import extract_lines, prior_orders, raw_orders
from starloom.sources.landing import land_in_scratch
from starloom.sources.warehouse import Warehouse


def extract_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file, the errors that lenient parsing would hide."""
    return extract.audit_lines(extract_lines(spark, data_dir))


def quoted_comma_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that the lenient parser misreads because it ignores quotes."""
    return extract.count_misparsed_values(
        read_data_lines(spark, land_in_scratch(extract_lines(spark, data_dir)))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract's columns: missing values, distinct values and ranges."""
    return extract.profile_columns(raw_orders(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate rows, since the fact load does not deduplicate them."""
    return extract.find_duplicate_rows(raw_orders(spark, data_dir))


def order_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose rows disagree on the timestamp, customer, payment or review score."""
    return extract.find_inconsistent_orders(raw_orders(spark, data_dir))


def timestamp_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each date string, valid or not, is parsed for the date dimension."""
    return lineage.trace_date_parsing(raw_orders(spark, data_dir))


def dimension_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each dimension member's key and attributes to their source order."""
    return lineage.trace_member_lineage(raw_orders(spark, data_dir))


def fact_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each filter and join of the fact load drops."""
    return lineage.compute_load_funnel(raw_orders(spark, data_dir))


def fact_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by the fact load, with their rejection reasons."""
    return Warehouse.scratch(spark).overwrite(
        "rejected_rows", rejects.rejected_rows(raw_orders(spark, data_dir))
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and reconcile the loaded and rejected rows against the extract by month."""
    warehouse = Warehouse.scratch(spark)
    raw_df = raw_orders(spark, data_dir)
    load_tables(warehouse, raw_df, ["fact_sales"])
    return rejects.reconcile_load(raw_df, warehouse.read("fact_sales"))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current fact table's foreign keys against the dimensions of the current and prior extracts."""
    raw_df = raw_orders(spark, data_dir)
    stars = {
        "current": build_dimensions(raw_df),
        "stale": build_dimensions(prior_orders(spark, data_dir)),
    }
    return integrity.check_referential_integrity(
        build_fact_sales(raw_df, stars["current"]), stars
    )


def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the prior load's surrogate keys to the current load's."""
    return integrity.compute_key_drift(
        prior_orders(spark, data_dir), raw_orders(spark, data_dir)
    )


def extract_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that were inserted, deleted or changed since the prior extract."""
    return snapshots.find_changed_orders(
        prior_orders(spark, data_dir), raw_orders(spark, data_dir)
    )


def extract_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's distribution drift since the prior extract."""
    return drift.compute_column_drift(
        prior_orders(spark, data_dir), raw_orders(spark, data_dir)
    )


def latest_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members whose latest row is ambiguous."""
    return members.find_ambiguous_members(raw_orders(spark, data_dir))


def category_translation_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill products' missing English category names from other rows' translations."""
    return members.fill_translations(raw_orders(spark, data_dir))


def order_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment does not match the sum of their items."""
    return amounts.find_payment_mismatches(raw_orders(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales whose price is non-positive or an outlier for their category."""
    return amounts.find_price_outliers(raw_orders(spark, data_dir))


def city_name_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spellings of each customer town to one standard spelling."""
    return towns.standardize_spellings(raw_orders(spark, data_dir))


def city_typo_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match town names containing typos or extra words to the postal lookup."""
    return towns.match_to_lookup(raw_orders(spark, data_dir))
