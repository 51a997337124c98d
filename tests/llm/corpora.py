"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "en": "th he an ing er on ed wh ly sh".split(),
    "de": "sch ein ung ver keit ch ü ge tz ß".split(),
    "fr": "eau é oi ment que elle aux è ç ier".split(),
    "es": "ción ñ os ll rr ado í ue ja ez".split(),
}
# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row row_key size score labels fingerprint label bucket repeated part draw group runs lines layout host weight "
    "kept n_words shard epoch prediction _salt _turn _slice _row a.b c`d"
).split()


def generate_prose(seed, n_words, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents():
    """Return documents with nulls in every column, blank and very long text, unusual characters, ties and duplicates."""
    passage = "\n".join(generate_prose(line_index, 20) for line_index in range(4))
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\v\f "),
        make_document(4, "12 34 -- !!"),
        make_document(5, "One"),
        make_document(
            6,
            " Straße İ \N{KELVIN SIGN} ΟΔΟΣ a\xa0b c\x85d e\x1cf g h \x00 ́x \N{GRINNING FACE} 漢字\n",
        ),
        make_document(7, generate_prose("long", 60_000)),
        make_document(8, "x" * 50_000),
        make_document(9, "again " * 3_000),
        *[make_document(10, passage)] * 2,
        make_document(11, passage, None, None),
        make_document(12, generate_prose("one", 60, "de"), "de"),
        make_document(12, generate_prose("other", 60, "fr"), "fr", "books"),
        make_document(None, passage),
        make_document(None, generate_prose("unnamed", 60, "es"), "es", None),
        make_document(None, None, None, None),
        make_document(-(2**63), generate_prose("least", 60)),
        make_document(2**63 - 1, generate_prose("least", 60)),
    ]


def with_clashing_columns(df):
    extra_columns = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return df.select(
        "*", *extra_columns, create_map(lit("a"), lit(1)).alias("attributes")
    )


def read_stored_rows(data_dir, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def write_corpus(output_dir, documents=(), benchmark=(), pages=()):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_SCHEMA),
        "pages": (pages, PAGES_SCHEMA),
    }
    for name, (rows, schema_ddl) in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))
