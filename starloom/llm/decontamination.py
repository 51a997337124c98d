"""Detect benchmark contamination in documents using SimHash fingerprints of item-sized sliding windows.

Every window of every document is fingerprinted and looked up in a multi-index of the benchmark items, which returns
all fingerprints within the Hamming radius. Each candidate is then verified with exact weighted-shingle similarity.

This catches exact copies, but no practical radius guarantees finding an edited or truncated one. Each item is
therefore also indexed by enough of its shingles that any span meeting the similarity threshold must contain one.
An exact search for the best span runs around each shingle hit, so there are no false negatives. Items too short to
have a shingle are matched by their full character sequence.

The benchmark is the query set: it is broadcast in chunks of bounded size, and each chunk takes one pass over the
documents, which are never shuffled for the search.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length, pmod, struct, xxhash64

from starloom.llm.batches import (
    Words,
    map_batches,
    rolling_hashes,
    slice_text_batches,
    hash_words,
)
from starloom.llm.expressions import ROW_KEY, row_key
from starloom.llm.hamming_index import MultiIndex, SlidingSimHash
from starloom.operators.relational import union_all
from starloom.runtime.scratch import materialize

# Approximate maximum size of the benchmark text in one broadcast chunk.
PART_BYTES = 4 << 20
# Words fingerprinted per tile, small enough for the bit counters to fit in the CPU cache.
TILE_WORDS = 8192

_SLICE_BYTES = 4 << 20
_TILE_CHARS = 1 << 15
_LEAKS_SCHEMA = f"row_key {ROW_KEY}, doc_id long, item_id long, first_word long, n_words long, similarity double"
_NOT_ALPHANUMERIC = re.compile(r"[^\w\n]+|_+")
# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese and Yi.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3005-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]"
)


@dataclass(frozen=True)
class LeakRules:
    """Settings that determine when a document span matches a benchmark item."""

    feature_words: int = 2
    """Words per SimHash feature. Short features keep an edited copy's fingerprint close to the original's."""
    radius: int = 7
    """Maximum Hamming distance for a candidate. More distant copies are found through the shingle index."""
    size_step: float = 1.25
    """Items within this length ratio share the shortest item's window size; 1 uses a separate size per length.

    A longer item is indexed by all its windows of that size, so an exact copy is still found at distance zero.
    """
    shingle_words: int = 5
    """Words per shingle in the exact check. Shorter items have no shingles and only match in full."""
    min_similarity: float = 0.8
    """Minimum :func:`weighted_similarity` between an item and a span of any length."""
    min_chars: int = 20
    """Minimum alphanumeric characters for an item without shingles, since short phrases often match by chance.

    Characters from scripts without word spacing count twice.
    """

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("the least similarity must be above 0, and at most 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best match for each document row and each item of ``benchmark (item_id, text)`` it contains.

    The output columns are ``row_key``, ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``. Ties
    go to the earliest match. Text is tokenized on whitespace and compared ignoring case and punctuation; tokens with
    no alphanumeric characters are not counted. Null texts and an empty benchmark match nothing, benchmark items are
    deduplicated, and null ids are preserved.
    """
    texts = docs.select(
        row_key(docs).alias("row_key"), col("doc_id").cast("long"), "text"
    )
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset=["text"])
        .distinct()
    )
    num_chunks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / PART_BYTES
        ),
    )
    leak_dfs = []
    for chunk_id in range(num_chunks):
        rows = items.where(
            pmod(xxhash64("item_id", "text"), num_chunks) == chunk_id
        ).collect()
        index = docs.sparkSession.sparkContext.broadcast(_ItemIndex(rows, rules))
        leak_dfs.append(
            materialize(
                map_batches(texts, partial(_scan_batches, index=index), _LEAKS_SCHEMA)
            )
        )
        index.unpersist()
    return union_all(leak_dfs)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest ``similarity`` (0 if none) per input row."""
    docs = docs.select("doc_id", "text")
    leaks = find_leaks(docs, benchmark, rules).distinct()
    leak_stats = leaks.groupBy("row_key").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    joined = docs.select(row_key(docs).alias("row_key"), "doc_id").join(
        materialize(leak_stats), "row_key", "left"
    )
    report = joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "similarity"
    )
    return report.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns and duplicates in the remaining rows."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, rules).select("row_key").distinct()
    )
    keyed_docs = docs.select(row_key(docs).alias("row_key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "row_key", "anti").select("row.*")


def weighted_similarity(
    left: Sequence[str], right: Sequence[str], shingle_words: int
) -> float:
    """Return the weight of the shingles shared by two word lists, divided by the larger of their total weights.

    Each shingle occurrence is weighted by its character count, so runs of short, common words contribute least.
    """
    left_bag, right_bag = (
        Counter(zip(*(words[i:] for i in range(shingle_words))))
        for words in (left, right)
    )
    overlap, *totals = (
        sum(count * sum(map(len, shingle)) for shingle, count in bag.items())
        for bag in (left_bag & right_bag, left_bag, right_bag)
    )
    return overlap / max(totals) if overlap else 0.0


def _find_best_span(
    item_words: list[str], doc_words: list[str], shingle_words: int, threshold: float
) -> tuple[int, int, float] | None:
    """Return ``(start, end, similarity)`` for the earliest best-matching span, or None if it is below ``threshold``.

    Only spans that start and end on a shared shingle are checked, since extra words at either end can't raise the score.
    """
    item_shingles, doc_shingles = (
        list(zip(*(words[i:] for i in range(shingle_words))))
        for words in (item_words, doc_words)
    )
    item_counts = Counter(item_shingles)
    item_weight = sum(sum(map(len, shingle)) for shingle in item_shingles)
    weights = [sum(map(len, shingle)) for shingle in doc_shingles]
    prefix_sums = [0, *accumulate(weights)]
    hits = [i for i, shingle in enumerate(doc_shingles) if shingle in item_counts]
    remaining_weight = sum(weights[i] for i in hits)
    best = None
    for rank, first in enumerate(hits):
        if min(remaining_weight / item_weight, 1) < threshold:
            break
        remaining_weight -= weights[first]
        unmatched_counts, overlap = dict(item_counts), 0
        for last in (hits[i] for i in range(rank, len(hits))):
            max_weight = max(item_weight, prefix_sums[last + 1] - prefix_sums[first])
            if item_weight / max_weight < threshold:
                break
            if unmatched_counts[doc_shingles[last]]:
                unmatched_counts[doc_shingles[last]] -= 1
                overlap += weights[last]
                if overlap / max_weight >= threshold:
                    best = (first, last + shingle_words, overlap / max_weight)
                    threshold = math.nextafter(overlap / max_weight, 2)
    return best


class _NormalizedWords:
    """The flattened, case-folded, punctuation-free words of a text batch, with the SimHash feature at each position."""

    def __init__(self, texts: pa.Array, feature_words: int):
        words = Words.split(texts)
        normalized = unicodedata.normalize(
            "NFKC", "\n".join(words.vocabulary.to_numpy(zero_copy_only=False))
        ).casefold()
        self._spellings = np.array(
            _NOT_ALPHANUMERIC.sub("", normalized).split("\n"), object
        )
        _, self._codes, self.bounds = words.where(
            self._spellings.astype(bool)[words.codes]
        )
        self.hashes = hash_words(self._spellings)[self._codes]
        self.features = rolling_hashes(self.hashes, feature_words)

    def between(self, start: int, end: int) -> list[str]:
        return self._spellings[self._codes[start:end]].tolist()


class _ShingleIndex:
    """Prefix filter that indexes enough shingles per item that the rest cannot reach the similarity threshold.

    The rarest shingles in the benchmark are chosen, so a shared opening phrase doesn't make every item a candidate.
    """

    def __init__(self, items: _NormalizedWords, rules: LeakRules):
        self._width = rules.shingle_words
        threshold = rules.min_similarity
        hashes = rolling_hashes(items.hashes, self._width)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        positions, self._reach = [], {}
        for item in np.flatnonzero(np.diff(items.bounds) >= self._width).tolist():
            start, end = items.bounds[item : item + 2].tolist()
            weights = np.convolve(
                list(map(len, items.between(start, end))),
                np.ones(self._width, int),
                "valid",
            )
            order = np.lexsort(
                (-weights, counts[inverse[start : start + len(weights)]])
            )
            total = weights.sum()
            prefix = (
                start + order[weights[order][::-1].cumsum()[::-1] / total >= threshold]
            )
            positions.extend(
                prefix[np.unique(hashes[prefix], return_index=True)[1]].tolist()
            )
            # Maximum match length in words: each extra word adds an unmatched shingle of at least one character per word.
            self._reach[item] = (
                end - start + math.ceil((total / threshold - total) / self._width)
            )
        self._index = MultiIndex(hashes[positions], 0)
        self._items = np.searchsorted(items.bounds, positions, "right") - 1

    def regions(self, words: _NormalizedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(doc, item, start, end)`` regions covering all leaks, in order for each document and item."""
        open_regions = {}
        for tile in range(0, len(words.hashes), TILE_WORDS):
            shingles = rolling_hashes(
                words.hashes[tile : tile + TILE_WORDS + self._width - 1], self._width
            )
            window, entry = self._index.search(shingles)
            doc_indices = np.searchsorted(words.bounds, tile + window, side="right") - 1
            hits = zip(
                (tile + window).tolist(),
                doc_indices.tolist(),
                self._items[entry].tolist(),
            )
            for position, doc, item in sorted(set(hits)):
                start = max(position - self._reach[item], words.bounds[doc])
                end = min(position + self._reach[item], words.bounds[doc + 1])
                region = open_regions.setdefault((doc, item), [start, end])
                if start > region[1]:
                    yield doc, item, *region
                    region[0] = start
                region[1] = end
        yield from ((*pair, *region) for pair, region in open_regions.items())


class _SequenceIndex:
    """Character-level index for items that word matching can miss: those with no shingles, and those that start or
    end in a script without word spacing, where surrounding text merges into a copy's first or last token.
    """

    def __init__(self, items: _NormalizedWords, rules: LeakRules):
        self._sequences = []
        for item, (start, end) in enumerate(pairwise(items.bounds)):
            sequence = "".join(items.between(start, end))
            if end - start >= rules.shingle_words:
                should_index = _UNSPACED_SCRIPTS.search(sequence[0] + sequence[-1])
            else:
                should_index = (
                    sequence
                    and len(sequence) + len(_UNSPACED_SCRIPTS.findall(sequence))
                    >= rules.min_chars
                )
            if should_index:
                self._sequences.append((item, sequence))
        self._width = min((len(sequence) for _, sequence in self._sequences), default=0)
        prefix_hashes = [
            self._hashes(sequence[: self._width])[0] for _, sequence in self._sequences
        ]
        self._index = MultiIndex(np.array(prefix_hashes, np.uint64), 0)

    def copies(self, words: _NormalizedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(doc, item, start, end)`` for the word span covering each exact match, in order."""
        if not self._sequences:
            return
        tokens = words.between(0, len(words.hashes))
        chars = "".join(tokens)
        offsets = np.cumsum([0, *map(len, tokens)])
        for tile in range(0, len(chars), _TILE_CHARS):
            window, entry = self._index.search(
                self._hashes(chars[tile : tile + _TILE_CHARS + self._width - 1])
            )
            for char_start, sequence_index in sorted(
                set(zip((tile + window).tolist(), entry.tolist()))
            ):
                item, sequence = self._sequences[sequence_index]
                if not chars.startswith(sequence, char_start):
                    continue
                char_end = char_start + len(sequence)
                start = np.searchsorted(offsets, char_start, side="right") - 1
                end = np.searchsorted(offsets, char_end)
                doc = np.searchsorted(words.bounds, start, side="right") - 1
                mid_word_bounds = {char_start, char_end} - {
                    offsets[start],
                    offsets[end],
                }
                if end <= words.bounds[doc + 1] and all(
                    _UNSPACED_SCRIPTS.search(chars, pos - 1, pos + 1)
                    for pos in mid_word_bounds
                ):
                    yield int(doc), item, start, end

    def _hashes(self, chars: str) -> np.ndarray:
        return rolling_hashes(
            np.frombuffer(chars.encode("utf-32-le"), "<u4").astype(np.uint64),
            self._width,
        )


class _ItemIndex:
    """Index of the benchmark items' window fingerprints, with one multi-index per window size."""

    def __init__(self, items: Sequence[tuple[int | None, str]], rules: LeakRules):
        self.rules = rules
        self.item_ids = [item_id for item_id, _ in items]
        self.words = _NormalizedWords(
            pa.array([text for _, text in items], pa.string()), rules.feature_words
        )
        self._shingles, self._sequences = _ShingleIndex(
            self.words, rules
        ), _SequenceIndex(self.words, rules)
        lengths = np.diff(self.words.bounds)
        windows, size = {}, 0
        for item in np.argsort(lengths):
            if lengths[item] >= max(rules.shingle_words, rules.feature_words):
                num_features = int(lengths[item]) - rules.feature_words + 1
                size = num_features if num_features > size * rules.size_step else size
                features = self.words.features[self.words.bounds[item] :][:num_features]
                fingerprints = SlidingSimHash(features, size).fingerprints(size)
                windows.setdefault(size, []).append(
                    (
                        fingerprints,
                        np.full(len(fingerprints), item),
                        np.arange(len(fingerprints)),
                    )
                )
        self._by_size = {}
        for size, entries in windows.items():
            fingerprints, item, offset = map(np.concatenate, zip(*entries))
            self._by_size[size] = MultiIndex(fingerprints, rules.radius), item, offset

    def candidates(self, words: _NormalizedWords) -> Iterator[tuple[int, int, int]]:
        """Yield ``(doc, item, start)`` for each SimHash candidate, where ``start`` is the item's implied position."""
        max_window_size = max(self._by_size, default=0)
        for tile in range(0, len(words.features), TILE_WORDS):
            simhash = SlidingSimHash(
                words.features[tile : tile + TILE_WORDS + max_window_size],
                max_window_size,
            )
            hits = set()
            for size, (index, items, offsets) in self._by_size.items():
                window, entry = index.search(simhash.fingerprints(size)[:TILE_WORDS])
                doc_indices = (
                    np.searchsorted(
                        words.bounds, tile + window + size // 2, side="right"
                    )
                    - 1
                )
                hits.update(
                    zip(
                        doc_indices.tolist(),
                        items[entry].tolist(),
                        (tile + window - offsets[entry]).tolist(),
                    )
                )
            yield from sorted(hits)

    def best_matches(
        self, texts: pa.Array
    ) -> list[tuple[int, int | None, int, int, float]]:
        """Return the best ``(doc, item_id, first_word, n_words, similarity)`` per matching document and item."""
        words = _NormalizedWords(texts, self.rules.feature_words)
        best = {}
        for doc, item, start in self.candidates(words):
            best_similarity = best[doc, item][-1] if (doc, item) in best else 0.0
            if best_similarity == 1.0:
                continue
            item_words = self.words.between(*self.words.bounds[item : item + 2])
            first = max(start, words.bounds[doc])
            end = min(start + len(item_words), words.bounds[doc + 1])
            similarity = weighted_similarity(
                item_words, words.between(first, end), self.rules.shingle_words
            )
            if similarity >= self.rules.min_similarity and similarity > best_similarity:
                best[doc, item] = (
                    doc,
                    self.item_ids[item],
                    first - words.bounds[doc],
                    end - first,
                    similarity,
                )
        refined_pairs = {pair for pair, match in best.items() if match[-1] == 1.0}
        for doc, item, start, stop in self._shingles.regions(words):
            threshold = (
                best[doc, item][-1]
                if (doc, item) in best
                else self.rules.min_similarity
            )
            # On a tie, an exact-search span replaces a SimHash window, which may have unrelated words at either end.
            threshold = (
                math.nextafter(threshold, 2)
                if (doc, item) in refined_pairs
                else threshold
            )
            if threshold > 1:
                continue
            item_words = self.words.between(*self.words.bounds[item : item + 2])
            if span := _find_best_span(
                item_words,
                words.between(start, stop),
                self.rules.shingle_words,
                threshold,
            ):
                (first, end, similarity), offset = span, start - words.bounds[doc]
                best[doc, item] = (
                    doc,
                    self.item_ids[item],
                    offset + first,
                    end - first,
                    similarity,
                )
                refined_pairs.add((doc, item))
        for doc, item, first, end in self._sequences.copies(words):
            first_word = first - words.bounds[doc]
            current_best = best.get((doc, item))
            if not current_best or current_best[-1] < 1 or first_word < current_best[2]:
                best[doc, item] = doc, self.item_ids[item], first_word, end - first, 1.0
        return list(best.values())


def _scan_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        if matches := index.value.best_matches(batch["text"]):
            row_indices, *match_columns = map(list, zip(*matches))
            yield batch["row_key"].take(row_indices), batch["doc_id"].take(
                row_indices
            ), *match_columns
