"""Helpers for processing Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's copy of this package to ``PYTHONPATH`` for Python workers that can access its directory.

    Remote workers get the package through ``--py-files`` or from their environment, as usual.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition. For each output batch, it yields one array or list per ``schema`` column."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Each group is loaded fully into memory, so the caller must bound its size."""
    add_package_to_worker_path(df.sparkSession)

    # Spark infers the UDF type from type hints, which it can't read from a functools.partial.
    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        first_row = 0
        while first_row < len(batch):
            last_row = int(
                np.searchsorted(
                    end_offsets,
                    target_bytes + (end_offsets[first_row - 1] if first_row else 0),
                )
            )
            yield batch.slice(first_row, last_row + 1 - first_row)
            first_row = last_row + 1


class Words(NamedTuple):
    """The words of multiple texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """The vocabulary index of each word occurrence."""
    bounds: np.ndarray
    """Offsets into ``codes``: text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``."""

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace. Null texts produce no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words.where(
            (pc.binary_length(words.vocabulary).to_numpy() > 0)[words.codes]
        )

    def where(self, mask: np.ndarray) -> "Words":
        """Keep the words where ``mask`` is true."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.bounds)
        return Words(self.vocabulary, self.codes[mask], self.bounds - dropped_before)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = pa.ListArray.from_arrays(
            self.bounds, self.vocabulary.cast(pa.string()).take(self.codes)
        )
        return pc.binary_join(word_lists, " ")


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each sliding window of ``width`` values.

    Each hash is the difference of two polynomial prefix sums, shifted back to degree zero. This vectorizes the
    computation over the whole array, at a cost independent of the window width.
    """
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(), out=prefixes[1:]
    )
    return (prefixes[width:] - prefixes[:count]) * np.full(
        count, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
