"""Mix sources to target weights using Sainte-Lague (Webster) apportionment of fixed-size blocks of words.

1. Convert weights to target word counts. Cap sources that would exceed the epoch limit and redistribute the excess.
2. Treat the mix as a sequence of fixed-size blocks split into shards. Assign each block in turn to the source with
   the highest quotient ``target / (2 * blocks so far + 1)``. This gives integer quotas per shard and keeps every
   prefix of the shards proportional.
3. Permute each source's documents into a cyclic stream using the seed, which determines the contents of its blocks.
   Shards fill their quotas from the head of that stream. No document repeats until all others have been sampled, and
   only a source's last block truncates a document.

Blocks are never enumerated: quotas and positions are computed arithmetically, so the cost depends only on the number
of documents, sources and shards. The implementation uses only DataFrame functions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.expressions import (
    SPACE,
    distinct_rows,
    row_key,
    text_or_empty,
    split_words,
)
from starloom.operators.joins import lookup
from starloom.operators.ordering import OrderedGroups, position, running_sum
from starloom.runtime.scratch import materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``, with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name, with None as the key for the null source. Unlisted sources get weight 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights can't be negative")
    cases = [
        when(col("source").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = (
            row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        ) % len(weights)
        return sources.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Source weighting, word budget and shard layout for a data mix."""

    weighting: Weighting
    budget: float = 1.0
    """Size of the mix, as a multiple of the corpus word count."""
    max_epochs: int = 3
    """Maximum number of times a document can be sampled."""
    block_words: int = 64
    """Words per block. A source's sampled word count differs from its target by about half a block."""
    shard_blocks: int = 1 << 20
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling plan, with one output row per input row.

    Returns ``row_key``, ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the number
    of words ``taken`` from the document, and the sampled ``pieces``: ``(shard, epoch, first_word, n_words)``.

    Null is treated as a distinct source. Texts that are null or have no words have size 0 and are never sampled.
    Sources with no words or zero weight have target 0. Duplicate rows and rows with null ids are treated as ordinary
    documents. The plan is deterministic for the same rows and seed, regardless of partitioning. Other columns are
    ignored.
    """
    size = F.size(split_words(text_or_empty())).cast("long")
    sort_hash = xxhash64(lit(config.seed), "doc_id", "text")
    columns = (
        row_key(docs).alias("row_key"),
        "doc_id",
        "source",
        size.alias("size"),
        sort_hash.alias("draw"),
    )
    doc_sizes = materialize(docs.select(*columns))
    sources = config.weighting(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        _with_apportionment_inputs(
            compute_capped_targets(sources, config.budget, config.max_epochs), config
        )
    )
    quotas = materialize(allocate_shard_quotas(targets, config.shard_blocks))

    permuted = OrderedGroups.sort(doc_sizes, ["source"], ["draw", "row_key"])
    streams = permuted.with_measures(end=running_sum("size"), place=position()).rows()
    doc_offsets = lookup(materialize(streams), targets, "source", null_safe=True)
    doc_columns = ["row_key", "doc_id", "source", "size", "source_size", "target"]
    pieces_by_doc = _pieces(doc_offsets, quotas, config).groupBy(
        "source_no", "place", *doc_columns
    )
    sampled_words = coalesce(F.sum("piece.n_words"), lit(0))
    plan = pieces_by_doc.agg(
        sampled_words.alias("taken"), sort_array(collect_list("piece")).alias("pieces")
    )
    return plan.drop("source_no", "place")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``row`` sampled by :func:`plan_mix` as a struct, once per ``epoch``, with its starting ``shard``.

    If a source's last block ends inside a document, that document is truncated there, at a word boundary.
    """
    pieces = plan_mix(docs, config).select(
        "row_key", explode(_merge_pieces_by_epoch(col("pieces"))).alias("copy")
    )
    words = split("row.text", f"(?<=[^{SPACE}])(?=[{SPACE}]++[^{SPACE}])")
    text = when(col("copy.whole"), col("row.text")).otherwise(
        array_join(F.slice(words, 1, "copy.n_words"), "")
    )
    sampled_docs = distinct_rows(docs).join(pieces, "row_key")
    return sampled_docs.select(
        "copy.shard", "copy.epoch", col("row").withField("text", text).alias("row")
    )


def compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its share of the budget by ``weight``, capped at ``max_epochs`` times its size.

    Uses water-filling: redistributing the excess until no source exceeds its cap converges to a single level of words
    per unit of weight. With sources sorted by when they reach their caps, each gives a candidate level by capping all
    preceding sources. The final level is the maximum candidate.
    """
    cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    window = Window.orderBy(try_divide(cap, "weight"), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_words = F.sum("source_size").over(full_window) * float(budget) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    levels = sources.withColumn("target", try_divide(remaining_words, remaining_weight))
    return levels.withColumn(
        "target", least(cap, col("weight") * F.max("target").over(full_window))
    )


def allocate_shard_quotas(shares: DataFrame, shard_blocks: int) -> DataFrame:
    """Compute the block ``quota`` and the source's ``first_block`` for each ``source_no`` and ``shard``.

    ``shares`` contains each source's ``share`` and the mix's ``n_sources`` and ``n_blocks``. Of the first ``h`` blocks,
    a source is allocated between ``share * (h - n_sources / 2)`` and ``share * (h + n_sources / 2)``, rounded.
    Only quotients between these bounds need to be ranked. Ties go to the smaller ``source_no``.
    """
    last_shard = ceil(col("n_blocks") / shard_blocks) - 1
    shards = shares.where("share > 0 AND n_blocks > 0").withColumn(
        "shard", explode(sequence(lit(0), last_shard))
    )
    cumulative_blocks = least((col("shard") + 1) * shard_blocks, "n_blocks")
    min_blocks = greatest(
        floor(col("share") * (cumulative_blocks - col("n_sources") / 2)), lit(0)
    )
    max_blocks = ceil(col("share") * (cumulative_blocks + col("n_sources") / 2))
    window = Window.partitionBy("shard")
    bounded = shards.withColumns(
        {"sure": min_blocks, "open": cumulative_blocks - F.sum(min_blocks).over(window)}
    )
    candidates = bounded.withColumn("held", explode(sequence("sure", max_blocks)))
    rank = row_number().over(
        window.orderBy(desc(col("share") / (2 * col("held") + 1)), "source_no")
    )
    ranked = candidates.withColumn("won", rank <= col("open")).groupBy(
        "shard", "source_no"
    )
    totals = ranked.agg((F.min("sure") + count_if("won")).alias("total"))
    first_block = lag("total", default=0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    return totals.withColumns(
        {"first_block": first_block, "quota": col("total") - first_block}
    ).drop("total")


def _with_apportionment_inputs(targets: DataFrame, config: MixConfig) -> DataFrame:
    window = Window.orderBy(asc_nulls_last("source"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_words = F.sum("target").over(full_window)
    return targets.withColumns(
        {
            "source_no": row_number().over(window),
            "share": try_divide("target", total_words),
            "n_sources": count("*").over(full_window),
            "n_blocks": ceil(F.round(total_words) / config.block_words),
        }
    )


def _pieces(doc_offsets: DataFrame, quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document, epoch and candidate shard. ``piece`` is null if no words fall in that shard."""
    block_words = config.block_words
    size = col("size")
    epochs = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
    )
    start = col("epoch") * col("source_size") + col("end") - size

    def shard_bound(word_offset: Column, direction: int) -> Column:
        """Return the lowest (``direction=-1``) or highest (``direction=1``) shard that could contain the word.

        A source's block ``k`` is within ``n_sources`` positions of ``(k + 1/2) / share`` in the mix.
        """
        mix_position = (floor(word_offset / block_words) + 0.5) / col(
            "share"
        ) + direction * col("n_sources")
        return floor(
            least(greatest(mix_position, lit(0)), "n_blocks") / config.shard_blocks
        )

    shards = when(
        (size > 0) & (col("share") > 0),
        sequence(shard_bound(start, -1), shard_bound(start + size, 1)),
    )
    candidates = epochs.withColumn("shard", explode_outer(shards)).join(
        quotas, ["source_no", "shard"], "left"
    )
    first_word = greatest(col("first_block") * block_words - start, lit(0))
    n_words = (
        least((col("first_block") + col("quota")) * block_words - start, size)
        - first_word
    )
    piece = struct(
        "shard", "epoch", first_word.alias("first_word"), n_words.alias("n_words")
    )
    return candidates.withColumn(
        "piece", when((col("quota") > 0) & (n_words > 0), piece)
    )


def _merge_pieces_by_epoch(pieces: Column) -> Column:
    """Merge pieces that were split at shard boundaries into one entry per epoch."""

    def build_epoch_entry(first_piece: Column) -> Column:
        n_words = least("size", col("taken") - first_piece["epoch"] * col("size")).cast(
            "int"
        )
        return first_piece.withField("n_words", n_words).withField(
            "whole", n_words == col("size")
        )

    return transform(
        F.filter(pieces, lambda piece: piece["first_word"] == 0), build_epoch_entry
    )
