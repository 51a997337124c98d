import random
from hashlib import sha256

import numpy as np
import pytest

from starloom.llm import queries, substring_dedup
from starloom.llm.batches import rolling_hashes
from starloom.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    to_multiset,
    make_document,
    documents,
    read_stored_rows,
    with_clashing_columns,
    words,
)


def brute_force_substring_dedup(rows, window):
    """Yield each row's document ID, its original words and the words remaining after deduplication."""
    tokenized_docs = [(doc_id, words(text)) for doc_id, text, *_ in rows]
    min_doc_id_by_ngram = {}
    for doc_id, doc_words in sorted(
        row for row in tokenized_docs if row[0] is not None
    ):
        for start in range(len(doc_words) - window + 1):
            min_doc_id_by_ngram.setdefault(
                " ".join(doc_words[start : start + window]), doc_id
            )
    for doc_id, doc_words in tokenized_docs:
        starts = [] if doc_id is None else range(len(doc_words) - window + 1)
        removed_indices = {
            s + i
            for s in starts
            if min_doc_id_by_ngram[" ".join(doc_words[s : s + window])] < doc_id
            for i in range(window)
        }
        yield doc_id, doc_words, [
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ]


def test_query_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            len(doc_words),
            len(doc_words) - len(remaining_words),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, doc_words, remaining_words in brute_force_substring_dedup(
            read_stored_rows(corpus), 13
        )
    ]
    assert to_multiset(queries.substring_dedup(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize("bucket_bytes", [50, 0.1])
def test_result_is_independent_of_partitioning_and_bucket_size(
    spark, monkeypatch, as_if_large, bucket_bytes
):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(0)
    rows = [
        make_document(rng.randint(-50, 150), " ".join(rng.choices("abcdef", k=i % 40)))
        for i in range(300)
    ]
    result_df = remove_repeated_windows(documents(spark, rows).repartition(5), window=4)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [
            (doc_id, " ".join(remaining_words))
            for doc_id, _, remaining_words in brute_force_substring_dedup(rows, 4)
        ]
    )


def test_overlapping_or_adjacent_windows_merge_into_one_interval(spark):
    rows = [
        make_document(1, "a b c d"),
        make_document(2, "x y z x y z"),
        make_document(3, "a b c d x y z NEW\n a b c"),
    ]
    result_df = remove_repeated_windows(
        with_clashing_columns(documents(spark, rows)), window=3
    )
    assert sorted(result_df.collect()) == [
        (1, "a b c d", 4, 0, []),
        (2, "x y z x y z", 6, 0, []),
        (3, "NEW", 11, 10, [(0, 7), (8, 11)]),
    ]


def test_passthrough_columns_are_unchanged(spark):
    input_df = with_clashing_columns(
        documents(
            spark,
            [make_document(1, "a b c", None), make_document(2, "a b c d", "de", None)],
        )
    )
    result_df = remove_repeated_windows(input_df, window=3, carry=input_df.columns)
    first, second = (row.asDict() for row in input_df.collect())
    assert [row.asDict() for row in sorted(result_df.collect())] == [
        first | {"n_words": 3, "n_removed": 0, "removed": []},
        second | {"text": "d", "n_words": 4, "n_removed": 3, "removed": [(0, 3)]},
    ]


def test_rolling_hash_depends_only_on_window_contents():
    values = np.random.default_rng(0).integers(0, 2**64, 50, dtype=np.uint64)
    hashes = rolling_hashes(values, 13).tolist()
    assert (
        hashes == [rolling_hashes(values[i : i + 13], 13)[0] for i in range(38)]
        and len(set(hashes)) == 38
    )
    assert rolling_hashes(values[:13][::-1], 13)[0] != hashes[0] and not len(
        rolling_hashes(values[:12], 13)
    )
