"""Hierarchical language identification: predict the language family, then the language within that family.

Each stage is a one-vs-one ensemble of linear support vector machines over hashed character n-grams. Within a family,
each pairwise classifier is trained on only its two languages, so it learns the features that separate closely related
ones. The classifiers are trained in parallel, one per task, on a bounded sample. Prediction always uses the full text.
"""

import functools
import math
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    greatest,
    isnotnull,
    struct,
    xxhash64,
)

from starloom.llm.batches import add_package_to_worker_path, map_groups
from starloom.llm.svm import SparseVector, fit_linear_svm
from starloom.operators.joins import lookup
from starloom.operators.relational import pushdown_barrier, top_per_group
from starloom.runtime.scratch import materialize

UNDETERMINED = "und"

# The model is broadcast, so cap its size: 2,048 pairwise classifiers, enough for 15 families of 15 languages each.
MAX_MODEL_BYTES = 512 << 20

# ISO 639-1 codes by language family or branch. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
        "yi",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

_HASH_BITS = 16
_LONGEST_GRAM = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_PAIR_CLASSIFIER_BYTES = np.dtype(np.float32).itemsize << _HASH_BITS
# Each training document is augmented with one excerpt of each of these lengths, to improve accuracy on short texts.
_EXCERPT_CHARS = (20, 80)
# Key of the family-level classifier. It cannot collide because family names are never empty.
_FAMILY_CLASSIFIER_KEY = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one binary classifier per label pair, in ``itertools.combinations`` order."""

    labels: Sequence[str]
    weights: np.ndarray
    """One row per label pair. A positive margin is a vote for the pair's first label."""

    def winner(self, features: SparseVector) -> tuple[str, float]:
        """Return the label with the most votes and its minimum margin. Break ties by that margin, then label order."""
        if len(self.labels) == 1:
            return self.labels[0], math.inf
        indices, values = features
        margins = {label: [] for label in self.labels}
        for (first, second), margin in zip(
            combinations(self.labels, 2), self.weights.take(indices, axis=1) @ values
        ):
            margins[first].append(float(margin))
            margins[second].append(-float(margin))
        best = max(
            self.labels,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return best, min(margins[best])


@dataclass(frozen=True)
class LanguageModel:
    """A family-level classifier plus one classifier per family. Uses 256 KB per label pair for any corpus size."""

    contests: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and a confidence score from 0 to 1.

        The score increases with the minimum margin across both stages; 0.5 is the decision boundary.
        """
        features = text_features(text or "")
        if not self.contests or not len(features[0]):
            return UNDETERMINED, 0.0
        family, family_margin = self.contests[_FAMILY_CLASSIFIER_KEY].winner(features)
        language, margin = self.contests[family].winner(features)
        return language, (1 + math.tanh(2 * min(family_margin, margin))) / 2


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 500,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    ``sample_size`` limits the documents per class for each pairwise classifier. Documents are sampled from all rows
    by text hash, so duplicates count once and training is deterministic. With no valid rows, the model always
    predicts ``und``.

    Variants such as ``pt-BR`` or ``sr_Latn`` use the family of their base language. Raises ``ValueError`` before
    training if the labels would require a model larger than ``MAX_MODEL_BYTES``.
    """
    sample = materialize(_sample_per_language(labelled, sample_size))
    # n labels need at least n - 1 pairwise classifiers, so collecting this many is enough to detect an oversized model.
    labels = (
        sample.select("lang")
        .distinct()
        .take(MAX_MODEL_BYTES // _PAIR_CLASSIFIER_BYTES + 2)
    )
    labels_by_family = _group_by_family(sorted(label for (label,) in labels), families)
    if not labels_by_family:
        return LanguageModel({})
    classes = {
        family: {lang: [lang] for lang in languages}
        for family, languages in labels_by_family.items()
    }
    classes[_FAMILY_CLASSIFIER_KEY] = labels_by_family
    if (
        sum(math.comb(len(group), 2) for group in classes.values())
        * _PAIR_CLASSIFIER_BYTES
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            "too many labels for one model: clean the lang column, or group them into families"
        )
    weights = _fit_pair_classifiers(sample, classes, sample_size)
    return LanguageModel(
        {
            key: OneVsOneClassifier(list(classes[key]), np.array(weights.get(key, [])))
            for key in classes
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based only on ``text``. Null or letterless texts get ``und`` and score 0."""
    add_package_to_worker_path(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [broadcast_model.value.predict(text.as_py()) for text in texts],
                result_type,
            )

    rows = docs.drop("lang_pred", "score").select(
        struct("*").alias("row"), predict("text").alias("prediction")
    )
    return rows.select(
        "row", pushdown_barrier(col("prediction")).alias("prediction")
    ).select("row.*", "prediction.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Drop rows predicted as ``und`` or scoring below ``min_score``, and fill null ``lang`` with the prediction."""
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    accepted = predictions.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    filled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return accepted.select(filled_row.alias("row")).select("row.*")


def text_features(text: str) -> SparseVector:
    """Extract hashed character 1- to 4-grams, after lowercasing and collapsing each run of non-letters to one space.

    Values are the square roots of relative frequencies, which gives a unit vector and keeps repeated words from
    dominating.
    """
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_alpha = _letter_mask().take(codepoints)
    if not is_alpha.any():
        return np.empty(0, np.int32), np.empty(0, np.float32)
    codepoints = np.where(is_alpha, codepoints, np.uint32(ord(" ")))[
        is_alpha | np.concatenate([[True], is_alpha[:-1]])
    ]
    ngram_hashes = [codepoints * _MULTIPLIER]
    for length in range(1, _LONGEST_GRAM):
        ngram_hashes.append((ngram_hashes[-1][:-1] + codepoints[length:]) * _MULTIPLIER)
    indices, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - _HASH_BITS), return_counts=True
    )
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


@functools.cache
def _letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _group_by_family(
    labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    labels_by_family: dict[str, list[str]] = {}
    for label in labels:
        language = (
            label if label in family_by_language else re.split("[-_]", label)[0].lower()
        )
        labels_by_family.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(label)
    return labels_by_family


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` texts with the lowest hashes per language, prefiltering to reduce the shuffle."""
    valid_docs = labelled.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hashed = valid_docs.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    threshold = greatest(
        F.min("draw"), (2 * sample_size + 20) / approx_count_distinct("draw")
    )
    thresholds = materialize(hashed.groupBy("lang").agg(threshold.alias("bound")))
    candidates = (
        lookup(hashed, thresholds, "lang")
        .where("draw <= bound")
        .dropDuplicates(["lang", "draw"])
    )
    return top_per_group(candidates, ["lang"], ["draw"], sample_size).select(
        *hashed.columns
    )


def _fit_pair_classifiers(
    sample: DataFrame,
    classes: Mapping[str, Mapping[str, Sequence[str]]],
    sample_size: int,
) -> dict[str, list[np.ndarray]]:
    """Train all pairwise classifiers and return their weights, grouped by one-vs-one classifier key.

    ``classes`` maps each classifier key to its class labels, and each label to the languages it covers.
    """
    assignments = [
        (classifier_key, pair_index, label == pair[0], language)
        for classifier_key, labels in classes.items()
        for pair_index, pair in enumerate(combinations(labels, 2))
        for label in pair
        for language in labels[label]
    ]
    mapping = sample.sparkSession.createDataFrame(
        assignments, "contest string, duel int, positive boolean, lang string"
    )
    hash_order = [xxhash64("draw"), "lang"]
    examples = top_per_group(
        sample.join(mapping, "lang"),
        ["contest", "duel", "positive"],
        hash_order,
        sample_size,
    )
    fitted = map_groups(
        examples,
        ["contest", "duel"],
        _fit_pair_classifier,
        "contest string, duel int, weights binary",
    )
    weights: dict[str, list[np.ndarray]] = {}
    for classifier_key, _, weight_bytes in sorted(fitted.collect()):
        weights.setdefault(classifier_key, []).append(
            np.frombuffer(weight_bytes, np.float32)
        )
    return weights


def _fit_pair_classifier(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("positive", "ascending")])
    examples = [
        text_features(excerpt)
        for text in rows["text"].to_pylist()
        for excerpt in (
            text,
            *(text[len(text) // 2 :][:length] for length in _EXCERPT_CHARS),
        )
    ]
    is_positive = np.repeat(rows["positive"].to_numpy(), 1 + len(_EXCERPT_CHARS))
    weights = fit_linear_svm(examples, is_positive, 1 << _HASH_BITS)
    return (
        rows.select(["contest", "duel"])
        .slice(0, 1)
        .append_column("weights", [[weights.tobytes()]])
    )
