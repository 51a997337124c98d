import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starloom.llm import components, near_dedup, queries
from starloom.llm.bk_tree import BKTree
from starloom.llm.components import label_components
from starloom.llm.near_dedup import (
    drop_near_duplicates,
    find_hamming_edges,
    shard_masks,
)
from tests.llm.corpora import (
    to_multiset,
    make_document,
    documents,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
    words,
)
from tests.support import make_df, get_physical_plan


def fingerprint(text):
    lowercase_words = [word.encode().lower() for word in words(text)]
    shingles = [
        lowercase_words[i : i + 4]
        for i in range(max(len(lowercase_words) - 3, min(len(lowercase_words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.setdefault(a, {a}):
            merged = component_by_node[a] | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return {frozenset(members) for members in component_by_node.values()}


def find_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(seed, count):
    """Generate signed fingerprints clustered within a small Hamming distance of four random centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), i % 7)) for i in range(count)
    )
    return sorted(
        {(rng.choice(centres) ^ flip_mask) - 2**63 for flip_mask in flip_masks}
    )


def test_query_matches_brute_force(spark, corpus):
    rows = [
        (doc_id, fingerprint(text)) for doc_id, text, *_ in read_stored_rows(corpus)
    ]
    expected = []
    for component in find_connected_components(
        find_near_pairs({value for _, value in rows}, 4)
    ):
        members = [row for row in rows if row[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    assert to_multiset(queries.simhash_near_dedup(spark, corpus)) == to_multiset(
        expected
    )


def test_split_shards_and_extra_tables_preserve_connected_components(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_dedup, "TREE_SIZE", 16)
    monkeypatch.setattr(near_dedup, "SHARD_SIZE", 0.01)
    fingerprints = make_clustered_fingerprints(0, 500)
    edges_df = find_hamming_edges(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint long"), 4
    )
    assert len(shard_masks(len(fingerprints), 4)) == 15
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        pair for pair in find_near_pairs(fingerprints, 4) if pair[0] != pair[1]
    )


@pytest.mark.parametrize("radius", [0, 4, 63])
def test_bk_tree_returns_exactly_the_nodes_within_radius(radius):
    nodes = make_clustered_fingerprints(1, 200)
    probes = make_clustered_fingerprints(1, 300)
    probe_indices, node_indices = BKTree.build(np.array(nodes)).search(
        np.array(probes), radius
    )
    expected = [
        (a, b) for a in probes for b in nodes if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert (
        sorted((probes[i], nodes[j]) for i, j in zip(probe_indices, node_indices))
        == expected
    )


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
def test_any_four_bit_flips_leave_at_least_one_shard_key_unchanged(count):
    masks = shard_masks(count, 4)
    rng = random.Random(0)
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1_000, i) for i in range(1_001, 1_200)]
        + [(-1, -2)]
    )
    labels = label_components(
        make_df(spark, [*edges, (-9, -9)], "a long, b long")
    ).collect()
    assert (
        find_connected_components(labels) == find_connected_components(edges)
        and len({label for _, label in labels}) == 3
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_prose(0, 3_000)
    other_text = generate_prose(1, 50)
    rows = [
        make_document(3, text.upper()),
        *[make_document(2, f"{text} more")] * 2,
        make_document(None, text),
        make_document(2, other_text),
    ]
    rows += [make_document(7, None), make_document(8, "")]
    input_df = with_clashing_columns(
        documents(spark, [*rows, *[make_document(None, "alone here")] * 2])
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.columns == input_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(2, f"{text} more"), (2, other_text), (7, None), (None, "alone here")]
    )


def test_dedup_shuffles_documents_and_retained_keys_once_each(spark, as_if_large):
    result_df = drop_near_duplicates(
        documents(
            spark, [make_document(i, generate_prose(i % 3, 50)) for i in range(9)]
        )
    )
    exchanges = [
        line for line in get_physical_plan(result_df).splitlines() if "Exchange" in line
    ]
    assert sum("row_key" in line for line in exchanges) == 2
