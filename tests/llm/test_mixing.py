import heapq
from collections import Counter

import pytest
from pyspark.sql.functions import inline

from starloom.llm import queries
from starloom.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    fixed_weights,
    mix_documents,
    plan_mix,
    allocate_shard_quotas,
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
from tests.support import make_df


def reshared(sizes, weights):
    """Compute per-source targets, capping each at three times its source size and redistributing the excess."""
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                3 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_query_samples_each_source_close_to_its_target(spark, corpus):
    rows, sizes = read_stored_rows(corpus), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = reshared(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    actual = queries.source_mix(spark, corpus).collect()
    expected = [
        (row[0], len(words(row[1])), sizes[row[3]], round(targets[row[3]], 5))
        for row in rows
    ]
    assert to_multiset(
        [(*row[:3], round(row.target, 5)) for row in actual]
    ) == to_multiset(expected)
    assert all(0 <= row.taken <= 3 * row.size for row in actual)
    for source, target in targets.items():
        n_sampled_words = sum(
            row.taken for row in actual if row.source_size == sizes[source]
        )
        assert abs(n_sampled_words - target) <= 2 * queries.MIX_CONFIG.block_words


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("tiny", 10, 3.0),
        ("next", 130, 3.0),
        ("large", 860, 2.0),
        ("empty", 0, 1.0),
        ("unwanted", 0, 0.0),
    ]
    targets_df = compute_capped_targets(
        make_df(spark, rows, "source string, source_size long, weight double"), 1.0, 3
    )
    assert dict(targets_df.select("source", "target").collect()) == dict(
        tiny=30, next=390, large=580, empty=0, unwanted=0
    )


@pytest.mark.parametrize(
    "votes", [[53, 24, 23], [1, 1, 1, 1], [1_000, 1, 3, 0, 17, 17, 250]]
)
def test_quotas_match_sainte_lague_apportionment(spark, votes):
    shares = [vote / sum(votes) for vote in votes]
    allocated = Counter()
    expected = Counter()
    quotient_heap = [(-share, source_no) for source_no, share in enumerate(shares)]
    heapq.heapify(quotient_heap)
    for block in range(1_003):
        top_source = quotient_heap[0][1]
        allocated[top_source] += 1
        expected[top_source, block // 7] += 1
        heapq.heapreplace(
            quotient_heap,
            (-shares[top_source] / (2 * allocated[top_source] + 1), top_source),
        )
    rows = [
        (source_no, share, len(votes), 1_003) for source_no, share in enumerate(shares)
    ]
    quotas_df = allocate_shard_quotas(
        make_df(
            spark, rows, "source_no int, share double, n_sources long, n_blocks long"
        ),
        7,
    )
    assert {
        (row.source_no, row.shard): row.quota
        for row in quotas_df.collect()
        if row.quota
    } == expected


@pytest.fixture(scope="module")
def uneven_rows():
    sources = ["web"] * 6 + ["books", None, "unnamed"]
    return [
        make_document(i, generate_prose(i, i * 7 % 90), source=sources[i % 9])
        for i in range(180)
    ]


def test_shards_have_equal_size_and_preserve_source_proportions(
    spark, as_if_large, uneven_rows
):
    config = MixConfig(
        fixed_weights({"web": 2, "books": 1, None: 1}), block_words=10, shard_blocks=8
    )
    pieces = (
        plan_mix(documents(spark, uneven_rows), config)
        .select("doc_id", "source", inline("pieces"))
        .collect()
    )
    word_counts = Counter()
    for piece in pieces:
        word_counts[piece.shard, piece.source] += piece.n_words
    full_shards = range(sum(len(words(row[1])) for row in uneven_rows) // 80)
    assert all(
        [word_counts[shard, source] for source in ("web", "books", None)]
        == [40, 20, 20]
        for shard in full_shards
    )
    sampled_positions = [
        (p.doc_id, p.epoch, p.first_word + i) for p in pieces for i in range(p.n_words)
    ]
    assert len(sampled_positions) == len(set(sampled_positions)) and all(
        piece.source != "unnamed" for piece in pieces
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, uneven_rows):
    def sample_documents(seed, num_partitions):
        config = MixConfig(fixed_weights({"web": 1}), budget=0.2, seed=seed)
        return to_multiset(
            plan_mix(
                documents(spark, uneven_rows).repartition(num_partitions), config
            ).select("doc_id", "taken")
        )

    assert sample_documents(1, 1) == sample_documents(1, 7) != sample_documents(2, 7)


def test_upsampling_repeats_whole_documents_and_truncates_only_the_last(spark):
    rows = [
        make_document(1, " a\tb  c d e\n", source="rare"),
        *[make_document(None, "x y", source=None)] * 2,
    ]
    rows += [make_document(3, None), make_document(4, "w " * 15)]
    input_df = with_clashing_columns(documents(spark, rows))
    mixed_df = mix_documents(
        input_df,
        MixConfig(fixed_weights({"rare": 1, None: 1}), block_words=1, shard_blocks=4),
    )
    assert mixed_df.select("row.*").columns == input_df.columns
    assert to_multiset(
        mixed_df.select("row.doc_id", "epoch", "row.text")
    ) == to_multiset(
        [
            (1, 0, rows[0][1]),
            (1, 1, rows[0][1]),
            (1, 2, " a\tb"),
            *[(None, epoch, "x y") for epoch in range(3)] * 2,
        ]
    )
