"""String expressions. Ids and names are compared bytewise, without trimming, unless they are normalized first."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
)


def is_non_empty(col_name: str) -> Column:
    """Return true unless the column is null or ``''``; whitespace counts as non-empty. Never null."""
    column = col(col_name)
    return column.isNotNull() & (column != "")


def empty_as_null(col_name: str) -> Column:
    """Replace empty strings with null so that aggregates ignore them."""
    return nullif(col(col_name), lit(""))


def normalize_text(text: Column | str) -> Column:
    """Strip accents, convert to lowercase, and collapse and trim whitespace."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    @arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    unaccented = lower(regexp_replace(normalize_nfd(text), r"\p{M}+", ""))
    return trim(regexp_replace(unaccented, r"[ \t\r\n]+", " "))


def descending_sort_key(text: Column | str) -> Column:
    """Build a sort key that reverses the byte ordering of ``text``, for use inside structs.

    Each hex digit is complemented. The trailing ``G`` sorts after every hex digit, so a string sorts after
    any longer string that has it as a prefix.
    """
    return concat(
        translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
    )
