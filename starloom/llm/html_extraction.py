"""Extract the main text of web pages using site style trees, based on Yi, Liu and Li (2003).

A host's pages are merged into one tree whose nodes are their shared element paths. Nodes with the same layout and
text on every page belong to the site template, while nodes that vary carry content. Entropy measures both kinds of
variation, and low-importance subtrees are pruned from each page.

A site's tree is never collected onto one machine. It is a table with one row per node, built by aggregation, so even
a host with a third of the crawl does not cause skew. Each page is joined only to the rows for its own nodes.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    length,
    lit,
    log,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starloom.llm.batches import map_batches, slice_text_batches
from starloom.llm.html_outline import TEXT, OutlineEntry, outline
from starloom.llm.html_pruning import NodeStats, select_main_text
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

_SLICE_BYTES = 2 << 20
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OUTLINES_SCHEMA = (
    "page_id long, url string, "
    "entries array<struct<parent: int, node: long, kind: tinyint, text: string, link_chars: int>>, "
    "nodes array<struct<node: long, style: long, contents: array<long>>>"
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and ``n_chars`` for each row of ``pages (page_id, url, html)``.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's main subtree. Entropy can't
    distinguish comments or rotating ads from content, and gives no signal for single-page sites, so elements marked
    up as boilerplate and link lists are also removed. Character references are decoded, whitespace is collapsed, and
    blocks are joined with a single space.

    Null or empty HTML yields an empty string. A page without a host is treated as its own site. Duplicate pages count
    once in the site tree, but each gets an output row. Null and duplicate ids are preserved; other columns are ignored.
    """
    outlines = parse_page_outlines(pages)
    tree = materialize(build_site_style_trees(outlines))
    # Pages with the same node set need the same tree rows, so grouping by layout keeps the lookup table small.
    with_layout = outlines.withColumn("layout", xxhash64("nodes.node"))
    layout_nodes = with_layout.select(
        "layout", explode("nodes.node").alias("node")
    ).distinct()
    stats_agg = collect_list(struct("node", *NodeStats._fields)).alias("stats")
    layout_stats = materialize(
        lookup(layout_nodes, tree, "node").groupBy("layout").agg(stats_agg)
    )
    with_stats = lookup(with_layout.drop("nodes"), layout_stats, "layout")
    texts = map_batches(
        with_stats,
        partial(_prune_pages, threshold=threshold),
        "page_id long, url string, text string",
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once and materialize its ``entries`` and ``nodes``, with each node's ``style`` and ``contents``."""
    host = coalesce(
        nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")),
        md5("html"),
        lit(""),
    )
    html = coalesce("html", lit(""))
    with_host = pages.select(
        col("page_id").cast("long"), "url", host.alias("host"), html.alias("text")
    )
    return materialize(
        map_batches(with_host, _outline_pages, _OUTLINES_SCHEMA), compression="zstd"
    )


def build_site_style_trees(outlines: DataFrame) -> DataFrame:
    """Return one row per ``node`` of each host's tree, with its ``pages`` count and two importance scores in [0, 1].

    ``presentation`` is the entropy of the node's child sequences. ``content`` is one minus the mean entropy of its
    text runs' distribution across pages. Both use the page count as the logarithm base, and equal 1 for a node that
    appears on only one page.
    """
    nodes = outlines.select("nodes").distinct().select(inline("nodes"))
    # Put the style at position 0 so a single aggregation counts both style and content features.
    features = nodes.select("node", posexplode(concat(array("style"), "contents")))
    feature_counts = features.groupBy(
        "node", (col("pos") == 0).alias("is_style"), "col"
    ).count()
    style_count = when(col("is_style"), col("count"))
    content_count = when(~col("is_style"), col("count"))
    page_count = F.sum(style_count)
    importances = (
        coalesce(
            1 - try_divide(F.sum(count * log(count)), F.sum(count) * log(page_count)),
            lit(1.0),
        )
        for count in (style_count, content_count)
    )
    rounded = (F.round(importance, 9) for importance in importances)
    return (
        feature_counts.groupBy("node")
        .agg(page_count, *rounded)
        .toDF("node", *NodeStats._fields)
    )


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        outlines = list(
            map(outline, batch["text"].to_pylist(), batch["host"].to_pylist())
        )
        yield batch["page_id"], batch["url"], outlines, list(
            map(_node_features, outlines)
        )


def _node_features(entries: Sequence[OutlineEntry]) -> list[tuple[int, int, list[int]]]:
    children = defaultdict(list)
    contents = defaultdict(set)
    for entry in entries[1:]:
        if entry.kind == TEXT:
            contents[entry.node].add(_hash(entry.text))
        else:
            children[entries[entry.parent].node].append(entry.node)
    return [
        (node, _hash(repr(children[node])), sorted(contents[node]))
        for node in sorted({e.node for e in entries})
    ]


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _prune_pages(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple]:
    for batch in batches:
        texts = []
        for entries, stats in zip(batch["entries"], batch["stats"]):
            stats_by_node = {
                node: NodeStats(*values) for node, *values in _structs_to_tuples(stats)
            }
            texts.append(
                select_main_text(
                    [OutlineEntry(*entry) for entry in _structs_to_tuples(entries)],
                    stats_by_node,
                    threshold,
                )
            )
        yield batch["page_id"], batch["url"], texts


def _structs_to_tuples(structs: pa.ListScalar) -> Iterator[tuple]:
    return zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in structs.values.flatten()
        )
    )
