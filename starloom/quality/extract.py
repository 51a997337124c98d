"""Data quality checks to run on an extract before loading it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    length,
    lit,
    min_by,
    size,
    split,
    struct,
    when,
)

from starloom.functions.money import total
from starloom.functions.text import is_non_empty
from starloom.operators.relational import union_all
from starloom.schemas import DOUBLE, RAW_ORDERS, TIMESTAMP
from starloom.sources.delimited import (
    HEADER,
    NULL_MARKER,
    NUMERIC_PATTERN,
    parse_lines,
    parse_quoted_lines,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_ERROR_TYPES = (
    "empty_lines",
    "short_lines",
    "long_lines",
    "repeated_headers",
    "bad_number_lines",
)
_ORDER_COLUMNS = (
    TIMESTAMP,
    "customer_unique_id",
    "customer_id",
    "total_payment_value",
    "review_score",
)


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header and count its data lines by error type.

    Errors are counted over all lines and the first line's is then subtracted, which takes one pass and no join.
    """
    classified_df = lines_df.withColumn("fields", split("line_text", ",")).select(
        "file_name",
        "line_no",
        col("line_text").isin(HEADER, _BYTE_ORDER_MARK + HEADER).alias("is_header"),
        _line_error_index().alias("fault"),
    )

    def count_errors(error_index: int) -> Column:
        return count_if(col("fault") == error_index) - min_by(
            "fault", "line_no"
        ).eqNullSafe(error_index).cast("int")

    return classified_df.groupBy("file_name").agg(
        min_by("is_header", "line_no").alias("header_ok"),
        (count("*") - 1).alias("data_lines"),
        *(
            count_errors(error_index).alias(name)
            for error_index, name in enumerate(_LINE_ERROR_TYPES)
        ),
    )


def count_misparsed_values(lines_df: DataFrame) -> DataFrame:
    """Count, per column, the well-formed data lines on which the lenient and quote-aware parsers disagree.

    The lenient parser ignores quotes, so a quoted comma silently shifts every later field into the wrong column.
    """
    expected_df = parse_quoted_lines(
        lines_df.select("line_text", col("line_text").alias("original"))
    ).rows
    comparison_df = parse_lines(
        expected_df.select(
            struct(*RAW_ORDERS.names).alias("meant"), col("original").alias("line_text")
        )
    )
    mismatch_counts = (
        count_if(expr(f"NOT {name} <=> meant.{name}")).alias(name)
        for name in RAW_ORDERS.names
    )
    totals_df = comparison_df.agg(
        count("*").alias("well_formed_lines"), *mismatch_counts
    )
    unpivoted_df = totals_df.unpivot(
        "well_formed_lines", RAW_ORDERS.names, "column_name", "misread_lines"
    )
    return unpivoted_df.select("column_name", "well_formed_lines", "misread_lines")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and exact distinct counts, and its maximum length or numeric range.

    All columns are profiled in a single scan by deriving the statistics from their value counts.
    """

    def build_value_struct(name: str, dtype: str) -> str:
        text_expr, number_expr = (
            (f"`{name}`", "NULL") if dtype == "string" else ("NULL", f"`{name}`")
        )
        return f"struct('{name}' AS column_name, string({text_expr}) AS text, double({number_expr}) AS number)"

    unpivoted_df = df.selectExpr(
        f"inline(array({', '.join(build_value_struct(*column) for column in df.dtypes)}))"
    )
    # Placeholder rows keep every column in the output when the table is empty, without affecting the counts.
    placeholder_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    value_counts_df = union_all(
        [unpivoted_df.groupBy("column_name", "text", "number").count(), placeholder_df]
    )
    is_null = isnull("text") & isnull("number")
    return value_counts_df.groupBy("column_name").agg(
        total("count").alias("row_count"),
        total(when(is_null, col("count"))).alias("null_count"),
        total(when(col("text") == "", col("count"))).alias("empty_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(length("text")).alias("max_length"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies")).where("copies > 1")


def find_inconsistent_orders(raw_df: DataFrame) -> DataFrame:
    """Return orders whose rows disagree on order-level columns, listing those columns in ``conflicts``."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    conflicts = concat_ws(
        ",", *(when(has_conflict(name), name) for name in _ORDER_COLUMNS)
    )
    by_order = raw_df.where(is_non_empty("order_id")).groupBy("order_id")
    return by_order.agg(
        count("*").alias("row_count"), conflicts.alias("conflicts")
    ).where(is_non_empty("conflicts"))


def _line_error_index() -> Column:
    """Return the index of a line's error in ``_LINE_ERROR_TYPES``, or null. Only the first match is reported."""
    numeric_fields = [
        get("fields", index)
        for index, column in enumerate(RAW_ORDERS)
        if column.dataType == DOUBLE
    ]
    parseable_flags = array(
        *(
            field.isin("", NULL_MARKER) | field.rlike(NUMERIC_PATTERN)
            for field in numeric_fields
        )
    )
    conditions = {
        "empty_lines": col("line_text") == "",
        "short_lines": size("fields") < len(RAW_ORDERS),
        "long_lines": size("fields") > len(RAW_ORDERS),
        "repeated_headers": col("line_text") == HEADER,
        "bad_number_lines": array_contains(parseable_flags, False),
    }
    return coalesce(
        *(
            when(conditions[name], error_index)
            for error_index, name in enumerate(_LINE_ERROR_TYPES)
        )
    )
