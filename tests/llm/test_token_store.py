import os
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import array
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.elias_fano import EliasFano
from starloom.llm.token_store import read_token_store, write_token_store
from starloom.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    to_multiset,
    make_document,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\vaZ7s'.,;:!?Σé\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}",
    "<|endoftext|>",
]


def vocabulary_path(name=queries.VOCABULARY_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_rows(rows, path, end_id):
    encodings = Tokenizer.from_file(path).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return [(row[0], (*encoding.ids, end_id)) for row, encoding in zip(rows, encodings)]


def assert_contiguous_in_id_order(rows):
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))


def test_token_ids_query_matches_full_text_tokenization(spark, corpus):
    expected = [
        (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids in encode_rows(read_stored_rows(corpus), vocabulary_path(), 2)
    ]
    actual = queries.token_ids(spark, corpus).collect()
    assert to_multiset(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual]
    ) == to_multiset(expected)
    assert_contiguous_in_id_order(actual)


def test_token_ids_above_uint16_round_trip_across_multiple_parts(
    spark, tmp_path, as_if_large
):
    path = vocabulary_path("byte_bpe_50k.json")
    store_dir = str(tmp_path / "store")
    rows = make_edge_case_documents()
    write_token_store(
        with_clashing_columns(documents(spark, rows)),
        store_dir,
        Vocabulary.from_file(spark, path),
        70_000,
    )
    actual = read_token_store(spark, store_dir).collect()
    assert to_multiset([(row.doc_id, tuple(row.ids)) for row in actual]) == to_multiset(
        encode_rows(rows, path, 70_000)
    )
    assert_contiguous_in_id_order(actual)
    assert spark.read.parquet(f"{store_dir}/parts").count() > 1


def test_part_contains_multiple_segments(spark, tmp_path):
    rows = [make_document(1, generate_prose(0, 100) * 2_000)] * 5
    assert_contiguous_in_id_order(
        queries.build_token_store(documents(spark, rows), str(tmp_path)).collect()
    )
    assert spark.read.parquet(f"{tmp_path}/segments").where("offset > 0").count() > 0


@pytest.fixture(scope="module")
def word_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return tokenizer, Vocabulary(tokenizer.to_str(), wordwise=True)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.characters(max_codepoint=0x24F)
        | st.characters(codec="utf-8")
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, fragments):
    tokenizer, vocabulary, text = *word_tokenizer, "".join(fragments)
    ids = np.frombuffer(vocabulary.encode(array([text]), 2)[0], "<u2")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**50), min_size=1, max_size=600))
def test_select_returns_every_offset(gaps):
    values = np.cumsum(gaps)
    assert (
        EliasFano.encode(values).select(np.arange(len(values))[::-1]).tolist()
        == values[::-1].tolist()
    )


def test_encoded_offsets_use_near_minimal_space():
    values = np.random.default_rng(0).integers(1, 2_000, 50_000).cumsum()
    encoded = EliasFano.encode(values)
    assert 8 * sum(map(len, encoded[1:])) / len(values) < 2.4 + np.log2(
        values[-1] / len(values)
    )
    assert encoded.select(np.arange(len(values))).tolist() == values.tolist()
    with pytest.raises(IndexError):
        encoded.select([len(values)])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
