"""Connected components by iterative graph contraction.

This follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). In each step,
every node is merged into the member of its neighbourhood with the lowest pseudo-random priority. This shrinks
the graph by a constant factor in expectation, so even a long chain takes a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from starloom.operators.joins import lookup, lookup_all
from starloom.operators.relational import union_all
from starloom.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by a representative node's id.

    Nodes that have only self-loops are omitted.
    """
    edges, mappings = _simplify_edges(edges), []
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        endpoint_lookups = {
            col: mapping.toDF(col, f"merged_{col}") for col in ("a", "b")
        }
        edges = _simplify_edges(
            lookup_all(edges, endpoint_lookups)
            .select("merged_a", "merged_b")
            .toDF("a", "b")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the member of its neighbourhood, including itself, with the lowest hash.

    Uses an aggregate instead of an adjacency list, so high-degree nodes are partially aggregated across tasks.
    """
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), col).alias("rank"), F.col(col).alias("id"))
            for col in "ab"
        )
    )
    candidates = union_all(
        edges.select(F.col(col).alias("node"), min_endpoint.alias("offer"))
        for col in "ab"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))
