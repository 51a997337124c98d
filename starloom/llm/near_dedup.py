"""Group near-duplicate documents using SimHash fingerprints and BK-tree search.

1. Deduplicate the fingerprints, so that any number of exact duplicates becomes a single node.
2. Shard the fingerprints by bit blocks across several hash tables, so that any two within the Hamming radius share
   a shard. Oversized shards are split into multiple trees.
3. Join each tree to the fingerprints in its shard, using a broadcast join if all trees together fit the session's
   broadcast threshold and a shuffle join otherwise. The search follows only edges within the radius.
4. Emit a spanning forest from each search instead of all matching pairs, and merge the forests into connected
   components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.batches import map_batches, slice_text_batches
from starloom.llm.bk_tree import BKTree
from starloom.llm.components import label_components, min_reachable_nodes
from starloom.llm.expressions import ROW_KEY, distinct_rows, row_key, text_or_empty
from starloom.operators.joins import fits_broadcast, lookup
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions

HASH_SEED = 42
# Target fingerprints per shard and approximate maximum per tree. These affect performance only, not results.
SHARD_SIZE = 128
TREE_SIZE = 1024
# More tables give smaller shards, but each table stores another copy of every fingerprint.
MAX_TABLES = 128

_SLICE_BYTES = 4 << 20
_FINGERPRINTS_SCHEMA = f"row_key {ROW_KEY}, doc_id long, fingerprint long"
_TREES_SCHEMA = (
    "shard long, tree long, nodes array<long>, edges array<int>, children array<int>"
)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``; the search is exact. ``component_id``
    is the minimum id in the row's connected component, including its own. Texts that are null or have no words get
    fingerprint zero, which is matched like any other. Rows with null ids are also matched, and a component with only
    such rows has a null ``component_id``. Rows that share an id are fingerprinted independently. Other columns are
    ignored.
    """
    labelled = _label_documents(docs.select("doc_id", "text"), shingle_words, radius)
    # Most documents are singletons and use their own id, so join only the components with multiple rows.
    components = labelled.groupBy("label").agg(
        F.min("doc_id").alias("least"), count("*").alias("rows")
    )
    joined = lookup(
        labelled,
        materialize(components.where("rows > 1").drop("rows")),
        "label",
        "left",
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    canonical = (
        _label_documents(docs, shingle_words, radius)
        .groupBy("label")
        .agg(F.min("row_key").alias("row_key"))
    )
    return distinct_rows(docs).join(canonical, "row_key").select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text. A bit is set if it is set in over half of the shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all ``fingerprint`` pairs in ``radius``."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    trees = materialize(
        _build_shard_trees(
            materialize(fingerprints.select("fingerprint").distinct()), radius
        )
    )
    # Distance is symmetric, so fingerprints only need to probe their own tree and earlier trees in the shard.
    probes = trees.select("shard", explode(sequence(lit(0), "tree")), "nodes").toDF(
        "shard", "tree", "probes"
    )
    hinted_trees = broadcast(trees) if fits_broadcast(trees) else trees
    searches = probes.join(hinted_trees, ["shard", "tree"])
    # Searches have small inputs but are CPU-heavy, so fix the partition count to prevent AQE from coalescing them.
    repartitioned = searches.repartition(
        get_shuffle_partitions(fingerprints.sparkSession),
        "shard",
        "tree",
        col("probes")[0],
    )
    return map_batches(
        repartitioned, partial(_search_trees, radius=radius), "a long, b long"
    )


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return one bit mask per table, such that any two fingerprints within ``radius`` match under at least one mask.

    At least ``k`` of ``radius + k`` bit blocks must be identical, so each combination of ``k`` blocks defines a table.
    ``k`` is increased until the masks distinguish enough shards for ``n_fingerprints``.
    """
    k = 1
    while (
        2 ** (64 * k / (radius + k)) * SHARD_SIZE < n_fingerprints
        and radius + k < 64
        and math.comb(radius + k + 1, k + 1) <= MAX_TABLES
    ):
        k += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + k))
        for block in range(radius + k)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _label_documents(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key, id, fingerprint and connected component ``label``."""
    texts = docs.select(
        row_key(docs).alias("row_key"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    hashed = materialize(
        map_batches(
            texts,
            partial(_fingerprints, shingle_words=shingle_words),
            _FINGERPRINTS_SCHEMA,
        )
    )
    labels = label_components(find_hamming_edges(hashed, radius)).toDF(
        "fingerprint", "label"
    )
    labelled = lookup(hashed, labels, "fingerprint", "left")
    return materialize(labelled.withColumn("label", coalesce("label", "fingerprint")))


def _fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        yield batch["row_key"], batch["doc_id"], [
            simhash(text, shingle_words) for text in texts
        ]


def _build_shard_trees(fingerprints: DataFrame, radius: int) -> DataFrame:
    n_fingerprints = fingerprints.count()
    shards_per_table = max(1, math.ceil(n_fingerprints / SHARD_SIZE))
    shard_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), shards_per_table)
        + table_index * shards_per_table
        for table_index, mask in enumerate(shard_masks(n_fingerprints, radius))
    ]
    sharded = fingerprints.withColumn("shard", explode(array(*shard_ids)))
    tree_counts = sharded.groupBy("shard").agg(
        ceil(count("*") / TREE_SIZE).alias("trees")
    )
    joined = lookup(
        sharded, materialize(tree_counts.where("trees > 1")), "shard", "left"
    )
    tree_id = pmod(xxhash64("shard", "fingerprint"), coalesce("trees", lit(1)))
    nodes = sort_array(collect_list("fingerprint")).alias("nodes")
    return map_batches(
        joined.groupBy("shard", tree_id.alias("tree")).agg(nodes),
        _build_trees,
        _TREES_SCHEMA,
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        trees = [BKTree.build(nodes.values.to_numpy()) for nodes in batch["nodes"]]
        yield batch["shard"], batch["tree"], *zip(*trees)


def _search_trees(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[list]:
    for batch in batches:
        forests = []
        for row in zip(*(batch[name] for name in ("probes", *BKTree._fields))):
            probes, *tree_arrays = (column.values.to_numpy() for column in row)
            forests.append(_spanning_forest(BKTree(*tree_arrays), probes, radius))
        yield [np.concatenate(endpoints) for endpoints in zip(*forests)]


def _spanning_forest(
    tree: BKTree, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    probe_indices, node_indices = tree.search(probes, radius)
    vertices = np.concatenate([tree.nodes, probes])
    roots = vertices[
        min_reachable_nodes(
            len(vertices), node_indices, len(tree.nodes) + probe_indices
        )
    ]
    return vertices[vertices != roots], roots[vertices != roots]
