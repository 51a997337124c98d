"""Write an extract to the landing directory as delimited text, overwriting the previous extract.

To copy source files there unchanged, see :mod:`starloom.sources.deliveries`.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when
from pyspark.sql.readwriter import DataFrameWriter

from starloom.operators.ordering import row_in_partition
from starloom.runtime import files
from starloom.runtime.scratch import new_folder
from starloom.sources.delimited import (
    HEADER,
    NULL_MARKER,
    encode_folder_label,
    read_data_lines,
)

_LANDED_ENTRY_PATTERN = re.compile(r"part-\d+-.*\.(csv|txt)|file=-.*")

# Quoting cannot be disabled, so the special characters are set to one that never appears in a landed value.
_VERBATIM_CSV_OPTIONS = {
    **dict.fromkeys(("quote", "escape", "comment"), "\r"),
    "header": True,
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def land_rows(df: DataFrame, folder: str) -> DataFrame:
    """Write typed rows to the landing directory without altering any values, and return the rejected rows.

    The format has no quoting, so a row is rejected if a string contains a comma or line break, or equals the null marker.
    """
    string_cols = [col(name) for name, data_type in df.dtypes if data_type == "string"]
    is_rejected = concat_ws("", *string_cols).rlike(r"[,\r\n]") | lit(NULL_MARKER).isin(
        *string_cols
    ).eqNullSafe(True)
    _create_overwrite_writer(df.where(~is_rejected), folder).options(
        **_VERBATIM_CSV_OPTIONS
    ).csv(folder)
    return df.where(is_rejected)


def land_repartitioned(spark: SparkSession, source: str, folder: str) -> None:
    """Write the data lines of a source file, or of all files under a directory, as evenly sized files."""
    files.require_disjoint_paths(spark, source, folder)
    # Each scan task writes one file, so prepend the header to the first line of each partition.
    output_line = concat(
        when(row_in_partition() == 0, f"{HEADER}\n").otherwise(""), "line_text"
    )
    _create_overwrite_writer(
        read_data_lines(spark, source).select(output_line), folder
    ).text(folder)


def land_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` to exactly one file per ``file_name``, ordered by ``line_no``.

    A single task writes each file, regardless of size, into a partition directory that encodes its name.
    The files are still splittable on read.
    """
    encoded_df = lines.select(
        encode_folder_label("file_name").alias("file"), "line_no", "line_text"
    )
    sorted_df = encoded_df.repartition("file").sortWithinPartitions("file", "line_no")
    _create_overwrite_writer(sorted_df.drop("line_no"), folder).partitionBy(
        "file"
    ).text(folder)


def land_in_scratch(lines: DataFrame) -> str:
    """Write ``lines`` to a new scratch directory with :func:`land_lines` and return its path."""
    scratch_dir = new_folder(lines.sparkSession, "landing")
    land_lines(lines, scratch_dir)
    return scratch_dir


def _create_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``folder`` contains anything other than a previously landed extract."""
    unexpected_names = [
        name
        for name in files.list_names(df.sparkSession, folder)
        if not _LANDED_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} is not a landing folder: it holds {unexpected_names[0]}"
        )
    return df.write.mode("overwrite").option("maxRecordsPerFile", 0)
