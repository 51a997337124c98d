"""Read comma-delimited extract files with an explicit schema.

Spark's CSV reader cannot be used: it drops empty lines and reads empty fields as null, while the fact load
distinguishes ``''`` from null. Files are instead read as text with normal input splits and parsed by expressions.

Lenient parsing is the warehouse default. The first line of each file is skipped. Each remaining line is
a row, split on every comma; quotes are ordinary characters. Fields map to columns by position: missing
fields are null and extra fields are ignored. The null marker and unparseable numbers become null.
"""

from collections.abc import Iterator
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from starloom.operators.relational import pushdown_barrier
from starloom.schemas import RAW_ORDERS

NULL_MARKER = r"\N"
HEADER = ",".join(RAW_ORDERS.names)
# A decimal number with optional sign, exponent and surrounding spaces. A cast alone would also accept "1d".
NUMERIC_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# A quoted or unquoted field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers keep matching time linear and stack depth constant for fields of any length.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


class QuotedParseResult(NamedTuple):
    """The result of quote-aware parsing. Each data line appears in exactly one of the two DataFrames."""

    rows: DataFrame
    malformed: DataFrame


def typed_columns_sql(schema: StructType, numerals_only: bool = True) -> list[str]:
    """Build SQL expressions that convert the array column ``fields`` into the schema's typed columns."""
    select_exprs = []
    for index, field in enumerate(schema):
        raw_expr = f"get(fields, {index})"
        if isinstance(field.dataType, StringType):
            typed_expr = f"nullif({raw_expr}, r'{NULL_MARKER}')"
        else:
            typed_expr = f"try_cast({raw_expr} AS {field.dataType.simpleString()})"
            if numerals_only:
                typed_expr = f"CASE WHEN {raw_expr} RLIKE r'{NUMERIC_PATTERN}' THEN {typed_expr} END"
        select_exprs.append(f"{typed_expr} AS `{field.name}`")
    return select_exprs


def parse_lines(
    lines_df: DataFrame, schema: StructType = RAW_ORDERS, numerals_only: bool = True
) -> DataFrame:
    """Replace ``line_text`` with the schema's columns using lenient parsing. No line is rejected.

    If ``numerals_only`` is false, numeric columns accept anything Spark can cast, including NaN and Infinity.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]
    fields_df = lines_df.select(
        *passthrough_cols, split("line_text", ",").alias("fields")
    )
    return fields_df.selectExpr(
        *passthrough_cols, *typed_columns_sql(schema, numerals_only)
    )


def parse_quoted_lines(
    lines_df: DataFrame, schema: StructType = RAW_ORDERS
) -> QuotedParseResult:
    """Like :func:`parse_lines`, but quote-aware, so commas inside quoted values are not treated as delimiters.

    A field that starts with a quote ends at its closing quote; embedded quotes are escaped by doubling. A line is
    malformed if it has an unclosed quote, text after a closing quote, or the wrong number of fields.
    """
    line = col("line_text")
    # Fast path: most lines contain no quotes and only need a split.
    is_unquoted = ~line.contains('"')
    regex_tokens = regexp_extract_all(
        concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1
    )
    tokenized_df = lines_df.withColumn(
        "tokens",
        pushdown_barrier(when(is_unquoted, split(line, ",")).otherwise(regex_tokens)),
    )
    # Tokenizing stops at the first syntax error, so the rejoined tokens equal the line only if it has no errors.
    is_valid = (size("tokens") == len(schema)) & (
        is_unquoted | (array_join("tokens", ",") == line)
    )

    def unquote(token: Column) -> Column:
        unescaped = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
        return when(token.startswith('"'), unescaped).otherwise(token)

    fields = when(is_unquoted, col("tokens")).otherwise(transform("tokens", unquote))
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]
    valid_df = (
        tokenized_df.where(is_valid)
        .withColumn("fields", fields)
        .selectExpr(*passthrough_cols, *typed_columns_sql(schema))
    )
    return QuotedParseResult(valid_df, tokenized_df.where(~is_valid).drop("tokens"))


def data_lines(text_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``line_text`` from a batch or streaming text scan, skipping each file's header.

    A task reads its splits sequentially, so a header is the first line of each new split at offset 0.
    Detecting it needs no shuffle or second scan, and only one number per line leaves the JVM.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("boolean")
    def is_header(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_split_id = np.zeros(1, dtype=np.int64)
        for batch in batches:
            split_ids = np.concatenate([prev_split_id, batch.to_numpy()])
            prev_split_id = split_ids[-1:]
            yield pa.array((split_ids[1:] != 0) & (split_ids[1:] != split_ids[:-1]))

    file_id = xxhash64("_metadata.file_path").bitwiseOR(1)
    first_split_id = when(col("_metadata.file_block_start") == 0, file_id).otherwise(0)
    flagged_df = text_df.select(
        _source_file_name_column().alias("file_name"),
        col("value").alias("line_text"),
        is_header.asNondeterministic()(first_split_id).alias("is_first"),
    )
    return flagged_df.where(~col("is_first")).drop("is_first")


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the :func:`data_lines` of a file, or of all files under a directory."""
    return data_lines(spark.read.text(path, recursiveFileLookup=True))


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_ORDERS,
    numerals_only: bool = True,
) -> DataFrame:
    """Read a file, or all files under a directory, using lenient parsing."""
    return parse_lines(
        read_data_lines(spark, path).select("line_text"), schema, numerals_only
    )


def encode_folder_label(file_name: Column | str) -> Column:
    """Reversibly encode a file name as a non-empty partition value that needs no escaping in a path or URI."""
    return concat(lit("-"), translate(url_encode(file_name), "%*", "~!"))


def get_source_file_name(path: str) -> str:
    """Return the source file name encoded in the partition directory, falling back to the file's own name."""
    file_path = PurePosixPath(path)
    encoded = file_path.parent.name.removeprefix("file=-")
    return (
        file_path.name
        if encoded == file_path.parent.name
        else unquote_plus(encoded.translate(str.maketrans("~!", "%*")))
    )


def _source_file_name_column() -> Column:
    """Return the column equivalent of :func:`get_source_file_name` for each line's input file."""
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    name_from_partition = translate(
        substr(parent_dir, lit(len("file=-") + 1)), "~!", "%*"
    )
    base_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(
        when(parent_dir.startswith("file=-"), name_from_partition).otherwise(base_name)
    )
