"""Detect licenses and rights reservations in text using prioritized signature rules.

The rules are defined in ``license_rules.txt``. A single-pass keyword prefilter selects the rules to evaluate, so a
typical text needs no regex matching. Overlapping detections are then resolved by containment and priority. The scan
is a single projection of DataFrame functions and requires no shuffle.
"""

import json
import re
import string
from collections.abc import Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    coalesce,
    concat,
    flatten,
    from_json,
    inline,
    lit,
    map_keys,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from starloom.llm.expressions import bind, indices, text_or_empty, split_words

# Words are delimited by any ASCII character other than a digit or lowercase letter.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BASE_HEADING = "Base phrases"
_RULE_SCHEMA = "struct<priority: int, label: string, pattern: string, confidence: double, base: boolean>"


class Rule(NamedTuple):
    """A regex rule matched against a text's lowercased words, joined by single spaces."""

    label: str
    keyword: str
    """A word that every match must contain."""
    pattern: str
    confidence: float
    base: bool = False
    """Whether matches are always reported, even when covered by another detection."""


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format documented in ``license_rules.txt`` and return them in priority order."""
    rules, confidence, heading = [], 1.0, ""
    for line in filter(None, map(str.strip, text.splitlines())):
        if match := re.fullmatch(r"\[([\d.]+)] (.*)", line):
            confidence, heading = float(match[1]), match[2]
        elif match := re.fullmatch(r"([\w.-]+): ([^@]*)@([^ (]+)([^@]*)", line):
            label, prefix, keyword, suffix = match.groups()
            if prefix.count("(") != prefix.count(")"):
                raise ValueError(f"the keyword stands inside a group: {line}")
            rules.append(
                Rule(
                    label,
                    keyword,
                    prefix + keyword + suffix,
                    confidence,
                    heading == _BASE_HEADING,
                )
            )
        elif not line.startswith("#"):
            raise ValueError(f"not a rule with one keyword: {line}")
    return rules


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, ``detections``, ``base_detections``, the sorted ``labels`` of both, and a ``score``.

    A detection is ``(first_word, last_word, priority, label, confidence)``, with zero-based word indices. Detections
    contained in another are suppressed. For identical or partially overlapping spans, the earlier rule takes
    precedence. ``base_detections`` lists all base rule matches, including suppressed ones. The score is the maximum
    confidence.

    Only ASCII letters are lowercased. Null or empty texts have no words, no detections and score 0. Rows are processed
    independently, so null ids and duplicates do not affect the result.
    """
    rules = load_default_rules() if rules is None else rules
    lower_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )

    def summarize(words: Column, matches: Column) -> Column:
        base_matches = F.filter(matches, lambda match: match["base"])
        arrays = {
            "detections": _resolve_overlaps(matches),
            "base_detections": base_matches,
        }
        fields = (
            transform(arr, lambda match: match.dropFields("base")).alias(name)
            for name, arr in arrays.items()
        )
        return array(struct(size(words).cast("long").alias("n_words"), *fields))

    result = bind(
        split_words(lower_text, _WORD),
        lambda words: bind(_find_matches(words, rules), partial(summarize, words)),
    )
    all_detections = concat("detections", "base_detections")
    return (
        docs.drop("n_words", "detections", "base_detections")
        .select("*", inline(result))
        .withColumn("labels", array_sort(array_distinct(all_detections["label"])))
        .withColumn(
            "score", coalesce(array_max(all_detections["confidence"]), lit(0.0))
        )
    )


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Match the rules whose keyword is in ``words``. Sort the matches by start, descending length, then priority."""
    by_keyword: dict[str, list[dict]] = {}
    for priority, rule in enumerate(rules):
        pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        by_keyword.setdefault(rule.keyword, []).append(
            rule._asdict() | {"priority": priority, "pattern": pattern}
        )
    rule_map = from_json(
        lit(json.dumps(by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )
    candidate_rules = flatten(
        transform(array_intersect(words, map_keys(rule_map)), lambda key: rule_map[key])
    )

    def sort_key(match: Column) -> Column:
        return array(match["first_word"], -match["last_word"], match["priority"])

    matches = flatten(
        transform(candidate_rules, lambda rule: _find_rule_matches(words, rule))
    )
    return array_sort(
        matches,
        lambda a, b: when(sort_key(a) < sort_key(b), -1)
        .when(sort_key(a) > sort_key(b), 1)
        .otherwise(0),
    )


def _find_rule_matches(words: Column, rule: Column) -> Column:
    """Find the word spans that match a rule.

    Spark has no function that returns all match positions, so matches are marked with angle brackets, which cannot
    occur in a word.
    """

    def extract_spans(marked_words: Column) -> Column:
        starts = F.filter(
            indices(size(marked_words)), lambda i: marked_words[i].startswith("<")
        )
        ends = F.filter(
            indices(size(marked_words)), lambda i: marked_words[i].endswith(">")
        )
        metadata = [
            rule[field].alias(field)
            for field in ("priority", "label", "confidence", "base")
        ]
        return zip_with(
            starts,
            ends,
            lambda a, b: struct(a.alias("first_word"), b.alias("last_word"), *metadata),
        )

    marked = regexp_replace(array_join(words, " "), rule["pattern"], lit("<$0>"))
    return bind(
        bind(
            marked,
            lambda text: split(when(text.contains("<"), text).otherwise(""), " "),
        ),
        extract_spans,
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps in one pass over sorted matches. Only the last accepted match can overlap the next one."""

    def merge_match(acc: Column, match: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        return (
            when(
                previous.isNull() | (match["first_word"] > previous["last_word"]),
                concat(acc, array(match)),
            )
            .when(
                (match["last_word"] <= previous["last_word"])
                | (match["priority"] > previous["priority"]),
                acc,
            )
            .otherwise(concat(F.slice(acc, 1, size(acc) - 1), array(match)))
        )

    return aggregate(matches, F.slice(matches, 1, 0), merge_match)
