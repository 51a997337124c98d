"""Tests for license detection. The license notices in this file are synthetic test data."""

import re

import pytest

from starloom.llm import queries
from starloom.llm.licenses import load_default_rules, parse_rules, scan_licenses
from tests.llm.corpora import (
    to_multiset,
    make_document,
    documents,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import get_physical_plan

BASELINE_LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def compute_baseline_result(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ngrams_by_start = [
        {" ".join(words[i : i + n]) for n in (2, 4)} for i in range(len(words))
    ]
    matches = [
        (i, BASELINE_LICENSE_LABELS[ngram])
        for i, ngrams in enumerate(ngrams_by_start)
        for ngram in ngrams & {*BASELINE_LICENSE_LABELS}
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_matches_baseline(spark, folder):
    actual = queries.license_scan(spark, folder).collect()
    assert to_multiset([row[:6] for row in actual]) == to_multiset(
        [compute_baseline_result(*row[:2]) for row in read_stored_rows(folder)]
    )
    for row in actual:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_query_matches_brute_force(spark, corpus):
    assert_matches_baseline(spark, corpus)


def test_base_phrases_match_whole_words_regardless_of_punctuation(spark, tmp_path):
    texts = [
        "MIT_License; mit\nlicense <mit> LICENSE, summit license, mit licenses, émit license, MİT license",
        "cc by cc by-sa 4.0 cc\xa0by Apache-License/GNU General Public License v3",
        "CC BY " * 3_000,
    ]
    assert_matches_baseline(
        spark,
        write_corpus(
            tmp_path, [make_document(i, text) for i, text in enumerate(texts)]
        ),
    )


def test_reports_most_specific_rule(spark):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "the GNU General Public License as published by the Free Software Foundation; either version 3": [
            "gpl-3.0"
        ],
        "Licensed under CC BY-NC-SA 4.0 or the MIT License.": [
            "cc-by-nc-sa-4.0",
            "mit",
        ],
        "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
        "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
        "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software": [
            "mit"
        ],
        "the 3-clause BSD license": ["bsd-3-clause"],
        "Copyright (c) 2021 Nobody. Tous droits réservés.": [
            "copyright-notice",
            "all-rights-reserved",
        ],
        "Er kam mit Apache, a driving license and a reserved seat.": [],
    }
    input_df = with_clashing_columns(
        documents(spark, [make_document(None, text) for text in expected])
    )
    result_df = scan_licenses(input_df)
    assert {
        row.text: [detection.label for detection in row.detections]
        for row in result_df.collect()
    } == expected
    assert sorted(result_df.columns) == sorted(
        {*input_df.columns, "detections", "base_detections"}
    )


def test_overlapping_matches_resolve_by_containment_then_priority(spark):
    rules = parse_rules(
        "inner: @b\nright: @d e\ntwin: @g\nouter: a @b c\nleft: c @d\nsame: @g\nweak: @e f"
    )
    rows = [
        make_document(1, "a b c"),
        make_document(2, "c d e f"),
        make_document(3, "g b"),
    ]
    actual = scan_licenses(documents(spark, rows), rules).orderBy("doc_id").collect()
    spans = [
        [
            (detection.first_word, detection.last_word, detection.label)
            for detection in row.detections
        ]
        for row in actual
    ]
    assert spans == [
        [(0, 2, "outer")],
        [(1, 2, "right")],
        [(0, 0, "twin"), (1, 1, "inner")],
    ]


def test_every_rule_pattern_requires_its_keyword():
    rules = load_default_rules()
    assert (
        len(rules) > 250
        and {rule.pattern: rule.label for rule in rules if rule.base}
        == BASELINE_LICENSE_LABELS
    )
    assert len({rule.pattern for rule in rules}) == len(rules)
    for rule in rules:
        required = rule.pattern
        while "(" in required:
            required = re.sub(r"\([^()]*\)(\?|\{\d,\d\})?", " ", required)
        assert (
            rule.keyword in required.split()
            and "|" not in required
            and not re.search(rule.pattern, "")
        )
    with pytest.raises(ValueError):
        parse_rules("optional: (@a )?b")


def test_plan_has_single_scan_and_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(queries.license_scan(spark, data_dir))
    assert plan.count("FileScan") == 1 and not re.search(
        "Exchange|Python|Arrow|from_json", plan
    )
