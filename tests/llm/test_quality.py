from collections import Counter

from starloom.llm import queries
from starloom.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    to_multiset,
    make_document,
    documents,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
    words,
)


def compute_baseline_result(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(doc_words) < 50 or 100 * n_repeated_words > 50 * len(doc_words)
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_query_matches_brute_force(spark, corpus):
    actual = queries.quality_rules(spark, corpus).collect()
    assert to_multiset([row[:7] for row in actual]) == to_multiset(
        [compute_baseline_result(*row[:2]) for row in read_stored_rows(corpus)]
    )
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in actual)


def test_predictions_agree_with_quality_labels(spark, data_dir):
    labels = {
        doc_id: quality == 1
        for doc_id, quality, _ in read_stored_rows(data_dir, "labels")
    }
    predictions = (
        queries.quality_rules(spark, data_dir).where("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def make_code_like_text(seed):
    return generate_prose(seed, 80).replace(" ", " <", 40)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, as_if_large):
    rows = [make_document(0, generate_prose(i, 80), "en", "news") for i in range(300)]
    rows += [make_document(0, make_code_like_text(i), None, "forum") for i in range(60)]
    rows += [
        make_document(1, make_code_like_text(1), "en", "news"),
        make_document(2, make_code_like_text(2), None, None),
        make_document(3, make_code_like_text(3), "xx", "forum"),
    ]
    rows += [
        make_document(4, generate_prose(4, 80).upper()),
        make_document(5, generate_prose(5, 240).replace(" ", "_", 180)),
        make_document(6, generate_prose(6, 49)),
    ]
    rejected_df = (
        evaluate_quality(documents(spark, rows))
        .where("NOT kept")
        .select("doc_id", "outliers")
    )
    symbol_outliers = ["symbols_per_word"]
    expected = [
        (1, symbol_outliers),
        (3, symbol_outliers),
        (4, ["capital_share"]),
        (5, ["word_length"]),
        (6, []),
    ]
    assert sorted(rejected_df.collect()) == expected


def test_outlier_margins_scale_with_group_spread(spark):
    # The low-quality documents are synthetic: prose with injected symbols or uppercase words.
    def make_text_with_symbols(seed, n_symbols):
        return generate_prose(seed, 200).replace(" ", " #", n_symbols)

    rows = [make_document(0, generate_prose(i, 200), source="tight") for i in range(60)]
    rows += [
        make_document(0, make_text_with_symbols(i, i % 8), source="loose")
        for i in range(60)
    ]
    rows += [
        make_document(1, make_text_with_symbols(1, 12), source="tight"),
        make_document(2, make_text_with_symbols(1, 12), source="loose"),
    ]
    rows += [
        make_document(
            3,
            f"{generate_prose(3, 30).upper()} {generate_prose(4, 170)}",
            source="tight",
        ),
        make_document(4, make_text_with_symbols(4, 2), source="tight"),
    ]
    rows += [
        (
            make_document(5, make_text_with_symbols(i, 60))
            if i < 12
            else make_document(0, generate_prose(i, 200))
        )
        for i in range(60)
    ]
    rejected_df = (
        evaluate_quality(documents(spark, rows))
        .where("NOT kept")
        .select("doc_id", "outliers")
    )
    symbol_outliers = ["symbols_per_word"]
    assert sorted(rejected_df.collect()) == [
        (1, symbol_outliers),
        (3, ["capital_share"]),
        *[(5, symbol_outliers)] * 12,
    ]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    valid_text = generate_prose(0, 50)
    rows = [
        *[make_document(1, valid_text)] * 2,
        make_document(1, "short"),
        make_document(None, valid_text),
        make_document(None, None),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    result_df = filter_by_quality(input_df)
    assert result_df.columns == input_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, valid_text), (1, valid_text), (None, valid_text)]
    )
