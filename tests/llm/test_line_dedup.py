import random

import pytest
from pyspark.sql.functions import lit

from starloom.llm import queries
from starloom.llm.line_dedup import remove_repeated_lines, winnow
from tests.llm.corpora import (
    to_multiset,
    make_document,
    documents,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, session_settings


def brute_force_line_dedup(rows, min_run):
    seen, result = set(), []
    for doc_id, text, *_ in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_lines = [
            (i, line.strip(" \t\r\f\v"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r\f\v")
        ]
        for start in range(len(nonblank_lines) - min_run + 1):
            run_indices, run = zip(*nonblank_lines[start : start + min_run])
            if run in seen:
                removed_indices.update(range(run_indices[0], run_indices[-1] + 1))
                if start and nonblank_lines[start - 1][0] in removed_indices:
                    removed_indices.update(
                        range(nonblank_lines[start - 1][0], run_indices[0])
                    )
            seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, deduplicated_text, len(lines), len(removed_indices)))
    return result


@pytest.mark.parametrize("folder", ["data_dir", "empty_corpus"])
def test_query_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert to_multiset(queries.line_dedup(spark, folder)) == to_multiset(
        brute_force_line_dedup(read_stored_rows(folder), 1)
    )


def test_removes_duplicate_runs_of_one_or_two_lines(spark):
    passage = generate_prose("passage", 60)
    line_pair = "first of two\nsecond of two"
    texts = [
        passage,
        passage,
        f"before\n{passage}\nafter",
        f"{line_pair}\nown\nfooter",
        f"new\n{line_pair}",
        "last\nfooter",
    ]
    result_df = remove_repeated_lines(
        documents(spark, [make_document(i, text) for i, text in enumerate(texts)])
    )
    expected = [
        (0, passage, 0),
        (1, "", 1),
        (2, "before\nafter", 1),
        (3, texts[3], 0),
        (4, "new", 2),
        (5, "last", 1),
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "n_removed_lines")
    ) == to_multiset(expected)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_winnowing_finds_all_duplicate_runs(spark, as_if_large, min_run):
    rng = random.Random(min_run)
    rows = [
        make_document(
            i, "\n".join(rng.choices(["a", " a\r", "b", "c", "d", "", " "], k=i % 30))
        )
        for i in range(120)
    ]
    result_df = remove_repeated_lines(documents(spark, rows), min_run)
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_removed_lines")
    ) == to_multiset(brute_force_line_dedup(rows, min_run))


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        *[make_document(1, run)] * 2,
        make_document(2, None),
        make_document(3, ""),
        make_document(None, f"new\n{run}\n\n{run}\nend"),
        make_document(4, long_text),
    ]
    rows += [
        make_document(5, f"{long_text}\nmore"),
        make_document(6, "x\ny\nz\n1"),
        make_document(6, "x\ny\nz\n2"),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    result_df = remove_repeated_lines(input_df)
    assert result_df.columns == [
        *input_df.columns,
        "n_lines",
        "n_removed_lines",
        "removed_runs",
    ]
    actual = [
        (row.doc_id, row.text, row.n_lines, *row.removed_runs)
        for row in result_df.collect()
    ]
    assert sorted(len(row) for row in actual if row[0] == 6) == [3, 4]
    assert to_multiset([row for row in actual if row[0] != 6]) == to_multiset(
        [
            *[(1, run, 3)] * 2,
            (2, None, 0),
            (3, "", 1),
            (None, "new\nend", 9, (1, 7)),
            (4, long_text, 20_000),
            (5, "more", 20_001, (0, 19_999)),
        ]
    )


def test_heavily_duplicated_row_triggers_skew_join(spark):
    body, run = generate_prose("own", 500), "a\nb\nc"
    rows = [make_document(1, run), *[make_document(2, f"{body}\n{run}")] * 400]
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_settings):
        result_df = remove_repeated_lines(documents(spark, rows).repartition(8)).select(
            "doc_id", "text"
        )
        assert to_multiset(result_df) == {(1, run): 1, (2, body): 400}
        assert "skew=true" in get_physical_plan(result_df)


def test_winnow_selects_minimum_of_each_window(spark):
    assert spark.range(1).select(winnow(lit([7, 3, 9, 8, 8, 9, 1]), 3)).first()[0] == [
        1,
        3,
        6,
    ]
