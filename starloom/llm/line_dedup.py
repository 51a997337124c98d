"""Deduplicate runs of lines across a corpus by winnowing line hashes, keeping the first occurrence.

1. Select the minimum of each window of ``min_run`` line hashes as a fingerprint (Schleimer, Wilkerson and Aiken,
   2003). Identical runs of that length are guaranteed to select the same line.
2. Keep only the positions of fingerprints that were selected more than once.
3. Extend each position in both directions using its context lines, and match it to the earliest position with the
   same content. Comparing only with the fingerprint's first occurrence would miss runs that first appear later.
4. Merge the matches into maximal runs and remove them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.expressions import bind, indices, row_key, text_or_empty
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

_LINE_PADDING = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove every run of at least ``min_run`` lines that also starts at an earlier position in the corpus.

    By default all repeated lines are removed, since a single line may be a whole paragraph or document. A larger
    ``min_run`` preserves shorter repeats, which suits texts with short lines such as source code.

    Returns the rows with deduplicated ``text``, ``n_lines`` (before removal), ``n_removed_lines`` and ``removed_runs``
    (the zero-based ``first`` and ``last`` line of each maximal run). Lines are split on ``\\n`` and trimmed for
    comparison. Blank lines neither count towards a run nor break it, and are removed if they fall inside one.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Different texts with the same id
    are ordered by hash. Rows with the same id and text are treated as one document and get the same result. A null
    text stays null and has no lines.
    """
    if min_run < 1:
        raise ValueError("a run needs at least one line")
    keyed = docs.drop("n_lines", "n_removed_lines", "removed_runs").select(
        row_key(docs.select("doc_id", "text")).alias("row_key"),
        struct("*").alias("row"),
    )
    anchors = materialize(_select_anchors(keyed.select("row_key", "row.text"), min_run))
    runs = _merge_runs(_find_repeated_spans(anchors, min_run), min_run)
    runs_by_doc = runs.groupBy("row_key").agg(
        sort_array(collect_list(struct("first", "last"))).alias("runs")
    )

    empty_runs = array().cast(runs_by_doc.schema["runs"].dataType)
    # AQE handles skew from heavily duplicated rows only if both join sides come directly from a shuffle. The runs grow
    # with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    build_side = materialize(runs_by_doc).hint("shuffle_hash")
    joined = keyed.join(build_side, "row_key", "left").withColumn(
        "runs", coalesce("runs", empty_runs)
    )
    with_lines = joined.withColumns(
        {
            "lines": split("row.text", "\n"),
            "removed": flatten(
                transform("runs", lambda run: sequence(run["first"], run["last"]))
            ),
        }
    )
    remaining_lines = transform(
        array_except(indices(size("lines")), "removed"), lambda i: col("lines")[i]
    )
    text = when(size("runs") > 0, array_join(remaining_lines, "\n")).otherwise(
        col("row.text")
    )
    return with_lines.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed_lines"),
        col("runs").alias("removed_runs"),
    )


def winnow(hashes: Column, window: int) -> Column:
    """Return the distinct positions of the minimum of every ``window`` consecutive hashes, leftmost on ties."""

    def window_argmin(start: Column) -> Column:
        window_hashes = F.slice(hashes, start + 1, window)
        return (
            start
            + array_position(window_hashes, array_min(window_hashes)).cast("int")
            - 1
        )

    return array_distinct(transform(indices(size(hashes) - window + 1), window_argmin))


def _select_anchors(texts: DataFrame, min_run: int) -> DataFrame:
    """Return each anchor's ``fingerprint``, non-blank context lines (``around``) and their start rank (``base``)."""
    trimmed = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(_LINE_PADDING))
    )
    numbered = transform(
        trimmed,
        lambda line, i: when(
            line != "", struct(i.alias("number"), xxhash64(line).alias("hash"))
        ),
    )

    def build_anchors(lines: Column) -> Column:
        def build_anchor(rank: Column) -> Column:
            start = greatest(rank - min_run + 1, lit(0))
            context = F.slice(lines, start + 1, rank + min_run - start)
            return struct(
                lines[rank]["hash"].alias("fingerprint"),
                start.alias("base"),
                context.alias("around"),
            )

        return transform(
            bind(lines["hash"], lambda hashes: winnow(hashes, min_run)), build_anchor
        )

    return texts.select("row_key", inline(bind(array_compact(numbered), build_anchors)))


def _find_repeated_spans(anchors: DataFrame, min_run: int) -> DataFrame:
    """Find spans of ``min_run`` lines around repeated fingerprints that duplicate an earlier span."""
    repeated = materialize(
        anchors.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )

    def build_span(offset: Column) -> Column:
        lines = F.slice("around", offset + 1, min_run)
        return struct(
            xxhash64(lines["hash"]).alias("content"),
            struct("row_key", (col("base") + offset).alias("rank")).alias("place"),
            lines[0]["number"].alias("first"),
            lines[min_run - 1]["number"].alias("last"),
        )

    anchor_spans = transform(indices(size("around") - min_run + 1), build_span)
    spans = materialize(
        lookup(anchors, repeated, "fingerprint", "semi").select(inline(anchor_spans))
    )
    first_occurrences = spans.groupBy("content").agg(
        F.min("place").alias("origin"), count("*").alias("count")
    )
    # Materialize so that AQE can split skewed join partitions when a line occurs in many documents.
    duplicates = lookup(
        spans, materialize(first_occurrences.where("count > 1")), "content"
    ).where("place > origin")
    return duplicates.select("place.*", "first", "last")


def _merge_runs(matches: DataFrame, min_run: int) -> DataFrame:
    window = Window.partitionBy("row_key").orderBy("rank")
    is_run_start = col("rank") - lag("rank").over(window) > min_run
    numbered = (
        matches.distinct()
        .withColumn("opens", is_run_start)
        .withColumn("run", count_if("opens").over(window))
    )
    return numbered.groupBy("row_key", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
