"""Filter documents by adaptive quality thresholds computed per language and source.

A fixed cutoff that suits English news rejects German compounds or source code. Here each signal's distribution is
summarized per language and source in a KLL quantile sketch, and a document fails if it lies far outside its own
group's quartiles. Unlike percentile trimming, Tukey fences reject nothing in a clean group. Small groups fall back
to the merged sketches of their language, or of the corpus. Only built-in DataFrame functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from starloom.llm.expressions import (
    WORD,
    bind,
    indices,
    row_key,
    text_or_empty,
    split_words,
)
from starloom.operators.joins import lookup, lookup_all
from starloom.runtime.scratch import materialize

SYMBOLS = "#*$%&|<>"
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two :func:`text_counts` fields whose extreme values indicate low-quality text."""

    name: str
    numerator: str
    denominator: str
    max_allowance: float
    """Cap on the allowance that replaces a narrow IQR, so that many low-quality documents can't widen the limits."""
    two_sided: bool = False
    step: int = 1
    """How much one benign occurrence, such as a repeated phrase or an uppercase word, adds to the numerator."""


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.03),
    QualitySignal("duplicate_line_share", "n_dup_lines", "n_lines", 0.13),
    QualitySignal(
        "repeated_word_share", "n_repeat_words", "n_words", 0.13, step=2 * _PHRASE_WORDS
    ),
    QualitySignal("capital_share", "n_capitals", "word_chars", 0.08, step=5),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two global base rules and the adaptive limits."""

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[QualitySignal] = SIGNALS
    fence: float = 3.0
    """Distance from the quartiles to the limits, as a multiple of the spread.

    Most signals are zero in most texts, so their quartiles coincide. The spread is therefore the larger of the
    interquartile range (IQR) and an allowance: the group's interdecile range plus the effect of one occurrence.
    """
    min_group: int = 50
    """Minimum number of documents for a group to get its own limits."""
    sketch_size: int = 2048
    """Sketches are exact up to this many documents. Above it, rank error is about 0.1% and varies between runs."""


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return, per input row, ``row_key``, ``doc_id``, the :func:`text_counts`, ``base_failed``, ``kept`` and
    ``outliers`` (the names of signals outside their limits). Limits are fitted on all rows that pass the base rules.

    A null text has no words and fails the base rules. A null language or source forms its own group. Limits are
    inclusive. Duplicate rows are each counted, null ids are passed through, and other columns are ignored.
    """
    key_cols = row_key(docs).alias("row_key"), "doc_id", "lang", "source"
    counts = docs.select(*key_cols, inline(array(text_counts(text_or_empty()))))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = materialize(
        counts.withColumn(
            "base_failed", (col("n_words") < rules.min_words) | too_repetitive
        )
    )

    group_key = _group_key("lang", "source")
    limits = (
        compute_adaptive_limits(metrics.where("NOT base_failed"), rules)
        .withColumn("group", group_key)
        .drop("lang", "source")
    )
    with_limits = lookup(
        metrics.withColumn("group", group_key), materialize(limits), "group", "left"
    )
    outlier_names = (
        when(_is_outlier(signal, rules.fence), signal.name) for signal in rules.signals
    )
    evaluated = with_limits.select(
        *metrics.columns, array_compact(array(*outlier_names)).alias("outliers")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("outliers") == 0)
    ).drop("lang", "source")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns and duplicate rows."""
    rejected = materialize(
        evaluate_quality(docs, rules).where("NOT kept").select("row_key").distinct()
    )
    keyed = docs.select(row_key(docs).alias("row_key"), struct("*").alias("row"))
    return keyed.join(rejected, "row_key", "anti").select("row.*")


def compute_adaptive_limits(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the statistics that define the limits per ``lang`` and ``source``. Each signal gets a struct of the
    ``lower`` and ``upper`` quartiles, the ``decile_range``, and ``grain``, the mean effect of one occurrence.

    Documents are sketched once. Language-level and corpus-level sketches are merged from the group sketches.
    """
    names = [signal.name for signal in rules.signals]
    sketch_aggs = (
        kll_sketch_agg_double(name, rules.sketch_size).alias(name) for name in names
    )
    ratios = metrics.withColumns(
        {signal.name: _signal_ratio(signal) for signal in rules.signals}
    )
    resolutions = {
        f"{signal.name}_grains": _signal_resolution(signal) for signal in rules.signals
    }
    resolution_sums = (
        F.sum(resolution).alias(name) for name, resolution in resolutions.items()
    )
    groups = ratios.groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"), *sketch_aggs, *resolution_sums
    )
    levels = {
        "group": _group_key("lang", "source"),
        "language": _group_key("lang"),
        "corpus": lit(True),
    }
    groups = materialize(groups.withColumns(levels))

    def compute_level_limits(level: str) -> DataFrame:
        merge_aggs = (
            kll_merge_agg_double(name, rules.sketch_size).alias(name) for name in names
        )
        merged = groups.groupBy(level).agg(
            *(F.sum(name).alias(name) for name in ("n_docs", *resolutions)), *merge_aggs
        )
        eligible = (
            merged
            if level == "corpus"
            else merged.where(col("n_docs") >= rules.min_group)
        )
        stats = struct(
            *(_signal_stats(signal).alias(signal.name) for signal in rules.signals)
        )
        return eligible.select(level, stats.alias(f"{level}_limits"))

    with_limits = lookup_all(
        groups.drop(*names),
        {level: compute_level_limits(level) for level in levels},
        "left",
    )
    effective_limits = coalesce(*(f"{level}_limits" for level in levels))
    return with_limits.select(
        "lang", "source", *(effective_limits[name].alias(name) for name in names)
    )


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_capitals``, ``n_lines`` (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by any word trigram that occurs more than once).
    """

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        split_words(text),
        lambda words: bind(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting finds them in ``O(n log n)`` without a shuffle.

    A first sort on integers (hash in the high bits, position in the low bits) leaves few candidates to sort as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = indices(size(words) - _PHRASE_WORDS + 1)
    hashed = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = transform(
        _keep_duplicates(hashed, lambda entry: shiftright(entry, 32)), _low_32_bits
    )
    repeated = _keep_duplicates(
        transform(candidates, build_ngram_struct), lambda entry: entry["words"]
    )["start"]
    covered = transform(
        repeated, lambda start: sequence(start, start + _PHRASE_WORDS - 1)
    )
    return size(array_distinct(flatten(covered)))


def _low_32_bits(number: Column) -> Column:
    return number.bitwiseAND(2**32 - 1).cast("int")


def _keep_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must naturally sort by that key first."""

    def filter_duplicates(ordered: Column) -> Column:
        def matches_neighbor(entry: Column, i: Column) -> Column:
            return (key(get(ordered, i - 1)) == key(entry)) | (
                key(get(ordered, i + 1)) == key(entry)
            )

        return F.filter(ordered, matches_neighbor)

    return bind(sort_array(entries), filter_duplicates)


def _group_key(*columns: str) -> Column:
    """Build a single non-null join key from nullable columns."""
    return to_json(struct(*columns))


def _signal_ratio(signal: QualitySignal) -> Column:
    return col(signal.numerator) / greatest(signal.denominator, lit(1))


def _signal_resolution(signal: QualitySignal) -> Column:
    return signal.step / greatest(signal.denominator, lit(1))


def _signal_stats(signal: QualitySignal) -> Column:
    ranks = 0.1, 0.25, 0.75, 0.9
    p10, p25, p75, p90 = (
        kll_sketch_get_quantile_double(signal.name, lit(rank)) for rank in ranks
    )
    mean_resolution = (col(f"{signal.name}_grains") / col("n_docs")).alias("grain")
    return struct(
        p25.alias("lower"),
        p75.alias("upper"),
        (p90 - p10).alias("decile_range"),
        mean_resolution,
    )


def _is_outlier(signal: QualitySignal, fence_multiplier: float) -> Column:
    stats = col(signal.name)
    # One occurrence has a larger effect on a text that is shorter than is typical for its group.
    allowance = least(
        stats["decile_range"] + greatest(stats["grain"], _signal_resolution(signal)),
        lit(signal.max_allowance),
    )
    margin = fence_multiplier * greatest(stats["upper"] - stats["lower"], allowance)
    lower_limit = stats["lower"] - margin if signal.two_sided else lit(0.0)
    return ~_signal_ratio(signal).between(lower_limit, stats["upper"] + margin)
