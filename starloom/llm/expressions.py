"""Column expressions for tokenization, arrays and row keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
# Fields are nullable to match the stored schema. Casting the join key on one side would reshuffle that side.
ROW_KEY = "struct<unnamed: boolean, id: long, digest: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column, pattern: str = WORD) -> Column:
    """Tokenize text into words, splitting on ASCII whitespace by default."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlining it in a lambda would evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key shared only by identical rows. It sorts by ``doc_id`` (nulls last), then by row hash."""
    non_text_cols = [quoted_col(name) for name in docs.columns if name != "text"]
    return struct(
        isnull("doc_id").alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(to_json(struct(*non_text_cols)), isnull("text"), "text").alias(
            "digest"
        ),
    ).cast(ROW_KEY)


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Return deduplicated rows as ``(row_key, row)``. Nesting the columns in a struct avoids name collisions."""
    return docs.select(
        row_key(docs).alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
