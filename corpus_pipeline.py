"""Corpus pipeline: language identification, near deduplication, decontamination, source mixing and tokenization.

Each stage takes ``(spark, docs_df, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. Every stage except the last returns the same columns as ``docs_df``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.language_id import fit_language_model, filter_identified
from starloom.llm.mixing import mix_documents
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.queries import MIX_CONFIG, read_table, build_token_store
from starloom.runtime.scratch import materialize, scratch_scope


def language_id(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents whose language can't be identified."""
    return filter_identified(docs_df, fit_language_model(docs_df))


def near_dedup(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (4-word shingle fingerprints, Hamming distance <= 4)."""
    return drop_near_duplicates(docs_df, shingle_words=4, radius=4)


def decontamination(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs_df, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document ids."""
    return (
        mix_documents(docs_df, MIX_CONFIG)
        .select("row.*")
        .withColumn("n_chars", length("text").cast("long"))
    )


def token_ids(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store to scratch space and return each document's location in it."""
    return build_token_store(docs_df)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_tokens(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like :func:`run`, but write the token store to a new ``output_dir`` and clean up scratch space."""
    with scratch_scope(spark):
        build_token_store(_apply_stages(STAGES[:-1], spark, sf_dir), output_dir)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs_df = read_table(spark, sf_dir)
    for _, stage in stages:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df
