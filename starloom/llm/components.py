"""Connected components for graphs with integer node ids and mostly small components.

Each task computes the components of a bounded partition of the edges, each node takes its minimum-rank candidate
label across partitions, and the graph is contracted. Labels are re-ranked by hash on every iteration, so even a long
chain converges in a logarithmic number of iterations; a graph that fits in one partition needs only one.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, pmod, xxhash64

from starloom.llm.batches import map_groups
from starloom.operators.joins import lookup, lookup_all
from starloom.runtime.scratch import materialize

EDGES_PER_TASK = 1_000_000


def label_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for edges ``(a, b)``, ignoring self-loops. A component's label is one of its nodes."""
    label_dfs = []
    while True:
        canonical_df = edges_df.where("a <> b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = materialize(canonical_df.distinct())
        num_partitions = max(1, math.ceil(edges_df.count() / EDGES_PER_TASK))
        label_dfs.append(
            materialize(
                _propagate_labels(edges_df, num_partitions, seed=len(label_dfs))
            )
        )
        if num_partitions == 1:
            break
        relabelled_df = lookup_all(
            edges_df, {col: label_dfs[-1].toDF(col, f"label_{col}") for col in "ab"}
        )
        edges_df = relabelled_df.select("label_a", "label_b").toDF("a", "b")

    labels_df = label_dfs.pop()
    for prev_labels_df in reversed(label_dfs):
        joined_df = lookup(
            prev_labels_df, labels_df.toDF("label", "final"), "label", "left"
        )
        labels_df = materialize(
            joined_df.select("node", coalesce("final", "label").alias("label"))
        )
    return labels_df


def min_reachable_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)``, given edges ``(a[i], b[i])``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _propagate_labels(edges_df: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    rank = partial(xxhash64, lit(seed))
    ranked_df = edges_df.withColumns(
        {
            "rank_a": rank("a"),
            "rank_b": rank("b"),
            "share": pmod(rank("a", "b"), num_partitions),
        }
    )
    candidates_df = map_groups(
        ranked_df, ["share"], _local_labels, "node long, label long"
    )
    return candidates_df.groupBy("node").agg(
        min_by("label", rank("label")).alias("label")
    )


def _local_labels(edges: pa.Table) -> pa.Table:
    endpoints, ranks = (
        np.concatenate([edges[prefix + col].to_numpy() for col in "ab"])
        for prefix in ("", "rank_")
    )
    # Hashing a single long is collision-free, so each distinct rank identifies exactly one node.
    _, first_idx, inverse_idx = np.unique(ranks, return_index=True, return_inverse=True)
    nodes = endpoints[first_idx]
    return pa.table(
        {
            "node": nodes,
            "label": nodes[min_reachable_nodes(len(nodes), *np.split(inverse_idx, 2))],
        }
    )
