from collections import Counter

import pytest

import corpus_pipeline
from starloom.llm.queries import read_table
from starloom.llm.token_store import read_token_store
from starloom.runtime.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    make_document,
    generate_prose,
    with_clashing_columns,
    words,
    write_corpus,
)


def iter_stage_results(spark, docs_df, folder):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs_df := materialize(stage(spark, docs_df, folder)))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = generate_prose("item", 30)
    languages = list(SYLLABLES)
    clean_rows = [
        make_document(
            i, generate_prose(i, 400, languages[i % 4]), languages[i % 4], "abc"[i % 3]
        )
        for i in range(60)
    ]
    bad_rows = [
        make_document(100, "12 34 56"),
        make_document(101, clean_rows[0][1].upper()),
        make_document(102, f"{generate_prose('host', 100)} {item}"),
    ]
    folder = write_corpus(tmp_path, clean_rows + bad_rows, [(1, item)])
    docs_df = with_clashing_columns(read_table(spark, folder))
    stage_dfs = list(iter_stage_results(spark, docs_df, folder))

    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])
    identified, deduplicated, decontaminated, mixed, tokenized = (
        df.collect() for df in stage_dfs
    )
    assert sorted(row.doc_id for row in identified) == [*range(60), 101, 102]
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 102]
    assert sorted(row[:5] for row in decontaminated) == clean_rows
    words_per_source = [
        sum(len(words(row.text)) for row in mixed if row.source == source)
        for source in "abc"
    ]
    assert words_per_source == pytest.approx([4_000, 8_000, 12_000], abs=64)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )

    corpus_pipeline.write_tokens(spark, folder, f"{folder}/tokens")
    assert to_multiset(
        read_token_store(spark, f"{folder}/tokens", with_ids=False)
    ) == to_multiset(tokenized)


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    *_, filtered_df, mixed_df, tokenized_df = iter_stage_results(
        spark, read_table(spark, odd_corpus), odd_corpus
    )
    filtered_counts, mixed_counts = (
        Counter(row.doc_id for row in df.collect()) for df in (filtered_df, mixed_df)
    )
    assert filtered_counts == Counter([None, -(2**63), 5, 6, 7, 8, 10, 12])
    assert (
        mixed_counts
        and mixed_counts.keys() <= filtered_counts.keys()
        and Counter(row.doc_id for row in tokenized_df.collect()) == mixed_counts
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
