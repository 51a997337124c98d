import random
import re

import numpy as np
import pytest

from starloom.llm import decontamination, queries
from starloom.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    weighted_similarity,
)
from starloom.llm.hamming_index import MultiIndex, SlidingSimHash
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    to_multiset,
    make_document,
    documents,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
    words,
)
from tests.support import make_df


def normalize_words(text):
    return [
        normalized
        for word in words(text)
        if (normalized := re.sub(r"[\W_]", "", word.casefold()))
    ]


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    items = {
        f" {' '.join(normalize_words(text))} "
        for _, text in read_stored_rows(corpus, "benchmark")
        if text
    }
    texts = [
        (doc_id, f" {' '.join(normalize_words(text))} ")
        for doc_id, text, *_ in read_stored_rows(corpus)
    ]
    match_counts = [
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts
    ]
    expected = [
        (doc_id, count > 0, count, float(count > 0)) for doc_id, count in match_counts
    ]
    assert to_multiset(queries.benchmark_decontamination(spark, corpus)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("size_step", [1, 1.25])
def test_finds_copies_of_any_length_at_any_offset(spark, monkeypatch, size_step):
    monkeypatch.setattr(decontamination, "PART_BYTES", 3_000)
    items = [
        (length, generate_prose(length, length))
        for length in (5, 6, 20, 22, 24, 300, 330)
    ]
    offsets = (0, 7, decontamination.TILE_WORDS - 3)
    copies = [(offset, item) for offset in offsets for item in items]
    rows = [
        make_document(i, f"{generate_prose(i, offset, 'fr')} ({item[1].upper()})")
        for i, (offset, item) in enumerate(copies)
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        LeakRules(size_step=size_step),
    )
    expected = [
        (i, length, offset, length, 1.0)
        for i, (offset, (length, _)) in enumerate(copies)
    ]
    assert to_multiset(leaks_df.drop("row_key")) == to_multiset(expected)


def test_finds_edited_copies_but_not_shuffled_or_half_copies(spark):
    rng = random.Random(0)
    items = [(i, generate_prose(f"item {i}", 40 + i % 40)) for i in range(200)]
    rows = []
    for i, text in items:
        edited, shuffled = text.split(), text.split()
        edited[rng.randrange(len(edited))] = "other"
        rng.shuffle(shuffled)
        rows += [
            make_document(
                i,
                f"{generate_prose(i, 30)} {' '.join(edited)} {generate_prose(-i, 30)}",
            ),
            make_document(-1, " ".join(shuffled)),
        ]
        rows += [
            make_document(-1, text[: len(text) // 2]),
            make_document(-1, text[len(text) // 2 :]),
        ]
    leaks = find_leaks(
        documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert all(
        leak.doc_id == leak.item_id and 0.8 <= leak.similarity < 1 for leak in leaks
    )
    assert len(leaks) >= 0.9 * len(items)


def make_near_duplicates(item, rng):
    item_words = item.split()
    edit_index = rng.randrange(len(item_words))
    n_trimmed = round(0.15 * len(item_words))
    edits = [
        [*item_words[:edit_index], *replacement, *item_words[edit_index + 1 :]]
        for replacement in (["other"], [], ["other", item_words[edit_index]])
    ]
    return [
        " ".join(variant)
        for variant in (
            *edits,
            item_words[: -round(0.1 * len(item_words))],
            item_words[:-n_trimmed],
            item_words[n_trimmed:],
        )
    ]


def test_edited_and_truncated_copies_match_brute_force(spark):
    # The benchmark items and their near-duplicates are synthetic.
    rng = random.Random(0)
    items = [
        (length, generate_prose(f"item {length}", length)) for length in range(15, 60)
    ]
    rows, expected = [], []
    for item_id, item in items:
        for variant in make_near_duplicates(item, rng):
            padding = generate_prose(len(rows), rng.randrange(4), "fr")
            doc_words = f"{padding} {variant} {padding}".split()
            spans = (
                doc_words[start:end]
                for start in range(len(doc_words))
                for end in range(start + 5, len(doc_words) + 1)
            )
            max_similarity = max(
                weighted_similarity(item.split(), span, 5) for span in spans
            )
            expected += [(len(rows), item_id, max_similarity)] * (max_similarity >= 0.8)
            rows.append(make_document(len(rows), " ".join(doc_words)))
    leaks_df = find_leaks(
        documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert len(rows) / 2 < len(expected) < len(rows)
    assert to_multiset(
        leaks_df.select("doc_id", "item_id", "similarity")
    ) == to_multiset(expected)


def test_reports_first_truncated_copy_with_highest_similarity(spark):
    item = generate_prose("item", 50).split()
    gap = generate_prose("gap", decontamination.TILE_WORDS - 60, "fr").split()
    text = " ".join([*item[:44], *gap, *item[:47], *gap, *item[:47]])
    leaks_df = find_leaks(
        documents(spark, [make_document(1, text)]),
        make_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA),
    )
    assert to_multiset(leaks_df.drop("row_key")) == to_multiset(
        [(1, 1, 44 + len(gap), 47, weighted_similarity(item, item[:47], 5))]
    )


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_prose("item", 20)
    clean_text = generate_prose("clean", 20)
    rows = [
        make_document(1, item),
        *[make_document(1, clean_text)] * 2,
        make_document(None, item),
        make_document(None, None),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    result_df = drop_contaminated(
        input_df,
        make_df(
            spark,
            [(None, item), (2, " ".join(clean_text.split()[:2]))],
            BENCHMARK_SCHEMA,
        ),
    )
    assert result_df.columns == input_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, clean_text), (1, clean_text), (None, None)]
    )
    assert drop_contaminated(
        input_df, make_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(rows)
    result_df = drop_contaminated(
        input_df,
        make_df(
            spark,
            [(None, item), (2, " ".join(clean_text.split()[:4]))],
            BENCHMARK_SCHEMA,
        ),
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(None, None)]
    )


def test_items_shorter_than_a_shingle_require_a_full_match(spark):
    # The benchmark questions are synthetic.
    short = "Define osmotic pressure briefly"
    chinese = "哪一条河流经的国家最多？"
    mixed = "如果 x 等于 3 那么结果是多少"
    items = [(1, short), (2, chinese), (3, mixed), (4, "Yes"), (5, "?!")]
    texts = [
        "Yes: DEFINE osmotic\npressure, briefly.",
        f"请回答{chinese}答案如下",
        f"题目{mixed}呢",
        f"re{short}",
    ]
    texts += [
        "Define osmotic",
        "pressure briefly",
        chinese[:-3],
        f"{'x' * 32_765} {short} {short}",
        None,
    ]
    input_df = documents(
        spark, [make_document(i, text) for i, text in enumerate(texts)]
    ).coalesce(1)
    expected = [
        (0, 1, 1, 4, 1.0),
        (1, 2, 0, 1, 1.0),
        (2, 3, 0, 5, 1.0),
        (7, 1, 1, 4, 1.0),
    ]
    assert to_multiset(
        find_leaks(input_df, make_df(spark, items, BENCHMARK_SCHEMA)).drop("row_key")
    ) == to_multiset(expected)


def test_similarity_weights_shingles_by_length():
    assert weighted_similarity(["a", "b", "long"], ["x", "b", "long"], 2) == 5 / 7
    assert weighted_similarity(["a", "b", "long"], ["a", "b", "x"], 2) == 2 / 7
    assert weighted_similarity(["a"], [], 2) == 0


@pytest.mark.parametrize("size", [1, 2, 255, 256, 700])
def test_sliding_simhash_matches_bitwise_majority_per_window(size):
    features = np.random.default_rng(0).integers(
        0, 2**64, 720, dtype=np.uint64
    ) | np.uint64(0xFF)
    windows = np.lib.stride_tricks.sliding_window_view(features, size)
    expected = sum(
        (2 * (windows >> bit & 1).sum(axis=1) > size).astype(np.uint64) << bit
        for bit in range(64)
    )
    assert (
        SlidingSimHash(features, size).fingerprints(size).tolist() == expected.tolist()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_multi_index_returns_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    probes = [
        fingerprints[i % 50] ^ sum(1 << bit for bit in rng.sample(range(64), i % 13))
        for i in range(3_000)
    ]
    matches = MultiIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    expected = {
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(*matches)) == expected
