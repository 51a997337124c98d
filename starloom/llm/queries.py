"""Queries that run each corpus operator on a data folder's full tables, with production settings and compact output.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``benchmark.parquet`` (item_id, text)
and ``pages.parquet`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    format_string,
    sha2,
    size,
)

from starloom.llm.decontamination import contamination_report
from starloom.llm.html_extraction import extract_main_text
from starloom.llm.language_id import fit_language_model, identify_languages
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.mixing import MixConfig, cyclic_weights, plan_mix
from starloom.llm.near_dedup import group_near_duplicates
from starloom.llm.quality import evaluate_quality
from starloom.llm.substring_dedup import remove_repeated_windows
from starloom.llm.token_store import read_token_store, write_token_store
from starloom.llm.tokenizing import Vocabulary
from starloom.runtime.scratch import new_folder

MIX_CONFIG = MixConfig(cyclic_weights(1, 2, 3))
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document."""
    return remove_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    ).drop("removed_runs")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words a corpus-sized mix takes from each document, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows seen in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions one of the four base licenses, and the labels of all detected licenses."""
    base_detections = col("base_detections")
    return scan_licenses(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).cast("long").alias("first_word"),
        array_max(base_detections["first_word"]).cast("long").alias("last_word"),
        array_join(array_sort(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's position in it."""
    return build_token_store(read_table(spark, data_dir))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, its pass/fail result, and the signals outside its group's limits."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_quality(read_table(spark, data_dir))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_token_store(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to ``folder``, or to scratch space, and list its documents.

    The vocabulary is read from the local folder ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "tokens")
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).resolve()
    write_token_store(
        docs,
        folder,
        Vocabulary.from_file(spark, f"file:{path}", wordwise=True),
        END_OF_DOCUMENT,
    )
    return read_token_store(spark, folder, with_ids=False)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
