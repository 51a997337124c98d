"""Remove passages that already occur in an earlier document, using Rabin-Karp hashes of all word windows.

1. Each task hashes every window and resolves duplicates within its own slice of the corpus locally.
2. The remaining hashes are shuffled to buckets, where all but the first document with each hash are flagged.
3. Duplicate hashes are joined back to their documents, and their windows are merged into maximal intervals to remove.

Hashes are shuffled without positions, in one packed row per slice and bucket. Each row omits the part of the hash
implied by the bucket id and delta-encodes the document ids. This takes about eight bytes per window, unless there are
so many buckets that each row holds only a few. To limit skew, even a passage that makes up a third of the corpus
reaches its bucket once per slice, not once per copy.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length
from pyspark.sql.types import StructType

from starloom.llm.batches import (
    Words,
    map_batches,
    map_groups,
    concat_ranges,
    rolling_hashes,
    slice_text_batches,
    hash_words,
)
from starloom.llm.expressions import quoted_col
from starloom.llm.packing import (
    pack_deltas,
    pack_fixed_width,
    unpack_deltas,
    unpack_fixed_width,
)
from starloom.operators.joins import lookup
from starloom.runtime.session import get_shuffle_partitions

# Approximate bytes of text whose windows a task holds in memory: when hashing a slice, and when processing a bucket.
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20

# With at least this many buckets, the bucket id implies a full byte of each hash.
_MIN_BUCKETS = 256
# Fibonacci hashing multiplier (2**64 / golden ratio). It distributes ids evenly, even those with a fixed stride.
_ID_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PACKED_SCHEMA = "bucket int, settled boolean, hashes binary, doc_ids binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur under a smaller ``doc_id``.

    Returns, per input row, ``doc_id``, ``text`` (the remaining words, joined by one space), ``n_words``, ``n_removed``
    and ``removed`` (maximal word intervals, zero-based with exclusive ``end``). Words are compared exactly, and windows
    are matched against the original input. Among ``n`` windows, each has a false positive probability of ``n / 2**64``.

    A null text has no words, and a text shorter than the window loses none. Duplicates within a text, or between rows
    with the same id, are kept. Rows with a null id are excluded from matching. The columns named in ``carry`` are
    passed through unchanged unless they collide with a result column; other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    carried = {
        f"carried_{i}": name
        for i, name in enumerate(carry)
        if name not in result_schema.names
    }
    aliased_cols = (quoted_col(name).alias(alias) for alias, name in carried.items())
    docs = docs.select(col("doc_id").cast("long"), "text", *aliased_cols)
    with_duplicates = lookup(
        docs,
        _find_repeated_hashes(docs.select("doc_id", "text"), window),
        "doc_id",
        "left",
    )
    schema = StructType(
        [*result_schema, *(docs.schema[alias] for alias in carried)]
    ).toDDL()
    deduplicated = map_batches(
        with_duplicates,
        partial(_remove_windows, window=window, carried=list(carried)),
        schema,
    )
    return deduplicated.toDF(*result_schema.names, *carried.values())


def _find_repeated_hashes(docs: DataFrame, window: int) -> DataFrame:
    """Collect, per ``doc_id`` with duplicates, the ``repeated`` window hashes that also occur under a smaller id."""
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    buckets = n_partitions * math.ceil(
        max(text_bytes / BUCKET_BYTES, _MIN_BUCKETS) / n_partitions
    )
    packed = map_batches(
        docs.dropna(),
        partial(_pack_windows, window=window, buckets=buckets),
        _PACKED_SCHEMA,
    )
    # Give each partition the same number of buckets; hash partitioning would give some several times more than others.
    partitioned = packed.repartitionById(n_partitions, "bucket")
    duplicates = map_groups(
        partitioned,
        ["bucket"],
        partial(_find_bucket_duplicates, buckets=buckets),
        "doc_id long, hash long",
    )
    return duplicates.groupBy("doc_id").agg(collect_list("hash").alias("repeated"))


def _hash_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the window starting at each word, and the number of complete windows in each text."""
    word_hashes = hash_words(words.vocabulary.to_numpy(zero_copy_only=False))[
        words.codes
    ]
    return rolling_hashes(word_hashes, window).view(np.int64), np.maximum(
        np.diff(words.bounds) - window + 1, 0
    )


def _flag_duplicate_windows(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the window's hash occurs under a smaller id; its previous occurrence has the same id."""
    order = np.argsort(hashes, kind="stable")
    hashes, doc_ids = hashes[order], doc_ids[order]
    is_run_start = np.r_[True, hashes[1:] != hashes[:-1]]
    in_earlier_doc = np.empty(len(order), bool)
    in_same_doc = np.empty(len(order), bool)
    in_earlier_doc[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )
    in_same_doc[order] = ~is_run_start & (doc_ids == np.roll(doc_ids, 1))
    return in_earlier_doc, in_same_doc


def _pack_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        batch = batch.sort_by("doc_id")
        words = Words.split(batch["text"])
        hashes, counts = _hash_windows(words, window)
        if not counts.any():
            continue
        hashes = hashes[concat_ranges(words.bounds[:-1], counts)].view(np.uint64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        in_earlier_doc, in_same_doc = _flag_duplicate_windows(hashes, doc_ids)
        is_first = ~in_earlier_doc & ~in_same_doc
        is_duplicate = in_earlier_doc & ~in_same_doc
        quotients, bucket_ids = np.divmod(hashes[is_first], buckets)
        yield _pack_by_bucket(
            bucket_ids,
            quotients,
            doc_ids[is_first],
            _quotient_bytes(buckets),
            settled=False,
        )
        if is_duplicate.any():
            # Known duplicates need no co-location by hash, so bucket them by document to spread out hot keys.
            bucket_ids = (
                doc_ids[is_duplicate].view(np.uint64) * _ID_HASH_MULTIPLIER >> 32
            ) % buckets
            yield _pack_by_bucket(
                bucket_ids, hashes[is_duplicate], doc_ids[is_duplicate], 8, settled=True
            )


def _quotient_bytes(buckets: int) -> int:
    """Return the bytes needed to store any hash after dividing it by the number of buckets."""
    return math.ceil(((2**64 - 1) // buckets).bit_length() / 8)


def _pack_by_bucket(
    bucket_ids: np.ndarray,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
    settled: bool,
) -> tuple:
    """Pack windows into one row per non-empty bucket, preserving their order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    bounds = np.flatnonzero(np.r_[True, bucket_ids[1:] != bucket_ids[:-1], True])
    used_buckets = bucket_ids[bounds[:-1]]
    return (
        used_buckets,
        [settled] * len(used_buckets),
        pack_fixed_width(hashes[order], bounds, width),
        pack_deltas(doc_ids[order], bounds),
    )


def _unpack(packed: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return unpack_fixed_width(packed["hashes"].combine_chunks(), width), unpack_deltas(
        packed["doc_ids"].combine_chunks()
    )


def _find_bucket_duplicates(packed: pa.Table, buckets: int) -> pa.Table:
    is_resolved = packed["settled"].to_numpy()
    hashes, doc_ids = _unpack(packed.filter(is_resolved), 8)
    if not is_resolved.all():
        quotients, candidate_ids = _unpack(
            packed.filter(~is_resolved), _quotient_bytes(buckets)
        )
        in_earlier_doc = _flag_duplicate_windows(quotients, candidate_ids)[0]
        hashes = np.r_[
            hashes, quotients[in_earlier_doc] * buckets + packed["bucket"][0].as_py()
        ]
        doc_ids = np.r_[doc_ids, candidate_ids[in_earlier_doc]]
    return pa.table({"doc_id": doc_ids, "hash": hashes.view(np.int64)})


def _remove_windows(
    batches: Iterator[pa.RecordBatch], window: int, carried: list[str]
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        words = Words.split(batch["text"])
        hashes, counts = _hash_windows(words, window)
        keep_mask = np.ones(len(words.codes), bool)
        removed = []
        for offset, count, repeated in zip(words.bounds, counts, batch["repeated"]):
            is_repeated = (
                np.isin(hashes[offset : offset + count], repeated.values)
                if repeated.is_valid
                else []
            )
            removed.append(_merge_intervals(np.flatnonzero(is_repeated), window))
            for start, end in removed[-1]:
                keep_mask[offset + start : offset + end] = False
        remaining_words = words.where(keep_mask)
        n_words = np.diff(words.bounds)
        n_removed = n_words - np.diff(remaining_words.bounds)
        yield batch[
            "doc_id"
        ], remaining_words.joined(), n_words, n_removed, removed, *batch.select(
            carried
        ).columns


def _merge_intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be sorted in ascending order."""
    if not len(starts):
        return []
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs]
