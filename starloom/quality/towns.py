"""Standardize and fuzzy-match town names so that reports group spelling variants together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from starloom.functions.geo import (
    CUSTOMER_POINT,
    SELLER_POINT,
    Point,
    distance_km,
    is_plausible,
)
from starloom.functions.text import normalize_text, is_non_empty
from starloom.operators.joins import lookup
from starloom.operators.nearest import join_sites_within_radius
from starloom.operators.relational import pushdown_barrier, first_per_group, union_all
from starloom.runtime.scratch import materialize

# An address within this distance of a town's centre counts as a location match.
NEAR_KM = 50
# Candidates below this name similarity are rejected regardless of distance.
MIN_SIMILARITY = 0.7

_SOURCES: dict[str, tuple[str, str, Point]] = {
    "lookup": ("cust_state", "cust_city", CUSTOMER_POINT),
    "customer": ("customer_state", "customer_city", CUSTOMER_POINT),
    "seller": ("seller_state", "seller_city", SELLER_POINT),
}
_SPELLING_COLUMNS = ["party", "state", "city"]


def standardize_spellings(raw_df: DataFrame) -> DataFrame:
    """Map each customer town spelling to the most frequent one with the same state and normalized name.

    Rows are aggregated first, so only distinct spellings are normalized and compared.
    """
    spellings_df = (
        raw_df.where(is_non_empty("customer_city"))
        .groupBy("customer_state", "customer_city")
        .agg(count("*").alias("row_count"))
        .withColumn("folded_name", normalize_text("customer_city"))
    )
    frequency_window = Window.partitionBy("customer_state", "folded_name").orderBy(
        desc("row_count"), "customer_city"
    )
    return spellings_df.withColumn(
        "standard_name", first("customer_city").over(frequency_window)
    )


def match_to_lookup(raw_df: DataFrame) -> DataFrame:
    """Fuzzy-match each customer and seller town spelling to a town in the postal lookup.

    ``method`` is ``exact`` if only case, accents and punctuation differ, ``embellished`` if the town name appears
    with extra words, ``misspelt`` if the spelling or one of its word n-grams is similar, and ``none`` if unmatched.
    Inexact matches must also agree on location. To avoid an all-pairs comparison, candidates are limited to nearby
    towns and towns whose name is within one edit of a word n-gram.
    """
    spellings_df = materialize(_spellings(raw_df))
    input_df = spellings_df.where("party <> 'lookup'")
    towns_df = materialize(
        _build_canonical_towns(spellings_df.where("party = 'lookup'"))
    )
    max_name_length = towns_df.agg(F.max(length("town.name"))).first()[0] or 0

    # An n-gram two or more characters longer than the longest town name can't be within one edit of any town.
    ngrams_df = (
        input_df.select("name")
        .distinct()
        .withColumn("run", explode(_word_ngrams("name", max_name_length + 1)))
    )
    index_df = materialize(
        towns_df.select(
            explode(_single_deletion_hashes("town.name")).alias("variant"), "town"
        )
    )
    similar_names_df = lookup(
        ngrams_df.withColumn("variant", explode(_single_deletion_hashes("run"))),
        index_df,
        "variant",
    )
    name_candidates_df = input_df.join(
        similar_names_df.drop("variant").distinct(), "name"
    )
    sites_df = towns_df.select(col("town").alias("site"), "town.lat", "town.lng")
    nearby_candidates_df = (
        join_sites_within_radius(input_df, sites_df, NEAR_KM)
        .withColumnRenamed("site", "town")
        .withColumn("run", col("name"))
    )

    candidates_df = _score_candidates(
        union_all([name_candidates_df, nearby_candidates_df])
    )
    rank_order = [desc_nulls_last("merit"), desc("town.row_count"), "town", "method"]
    return first_per_group(
        union_all([candidates_df, input_df]), _SPELLING_COLUMNS, rank_order
    ).select(
        *_SPELLING_COLUMNS,
        "row_count",
        col("town.state").alias("matched_state"),
        col("town.city").alias("matched_city"),
        coalesce("method", lit("none")).alias("method"),
        "similarity",
        "distance_km",
    )


def _spellings(raw_df: DataFrame) -> DataFrame:
    """Return each party's distinct spellings with their row count, normalized ``name`` and most frequent location."""

    def build_address_struct(
        party: str, state_col: str, city_col: str, point: Point
    ) -> Column:
        coordinates = struct(
            *(
                F.round(name, 2).alias(alias)
                for name, alias in zip(point, ("lat", "lng"))
            )
        )
        fields = (
            lit(party),
            col(state_col),
            col(city_col),
            when(is_plausible(point), coordinates),
        )
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, [*_SPELLING_COLUMNS, "position"])
            )
        )

    addresses_df = raw_df.select(
        inline(
            array(
                *(
                    build_address_struct(party, *columns)
                    for party, columns in _SOURCES.items()
                )
            )
        )
    )
    most_frequent_location = F.max(struct(isnotnull("position"), "count", "position"))[
        "position"
    ]
    return (
        addresses_df.where(is_non_empty("city"))
        .groupBy(*_SPELLING_COLUMNS, "position")
        .count()
        .groupBy(*_SPELLING_COLUMNS)
        .agg(F.sum("count").alias("row_count"), most_frequent_location.alias("usual"))
        .select(*_SPELLING_COLUMNS, "row_count", "usual.*")
        .withColumn(
            "name", trim(regexp_replace(normalize_text("city"), r"[^\p{L}\p{N}]+", " "))
        )
    )


def _build_canonical_towns(lookup_spellings_df: DataFrame) -> DataFrame:
    """Build one ``town`` struct per state and normalized name, using the most frequent spelling."""
    valid_df = lookup_spellings_df.where(is_non_empty("name") & is_non_empty("state"))
    towns_df = first_per_group(valid_df, ["state", "name"], [desc("row_count"), "city"])
    return towns_df.select(
        struct("state", "city", "name", "row_count", "lat", "lng").alias("town")
    )


def _single_deletion_hashes(column: str) -> Column:
    """Hash a string and each of its single-character deletions. Strings one edit apart share a hash."""

    def hash_deletion(index: Column) -> Column:
        return xxhash64(overlay(col(column), lit(""), index, 1))

    return array_distinct(
        transform(sequence(lit(1), length(column) + 1), hash_deletion)
    )


def _word_ngrams(column: str, max_length: int) -> Column:
    """Return all distinct word n-grams of at most ``max_length`` characters."""
    longest_ngrams = regexp_extract_all(
        column, lit(rf"(?<![^ ])(?=(.{{1,{max_length}}})(?![^ ]))"), 1
    )

    def get_prefixes(ngram: Column) -> Column:
        return transform(
            split(ngram, " "),
            lambda _, i: call_function("substring_index", ngram, lit(" "), i + 1),
        )

    return array_distinct(
        flatten(transform(array_distinct(longest_ngrams), get_prefixes))
    )


def _score_candidates(candidates_df: DataFrame) -> DataFrame:
    """Return the accepted candidates with a ``merit`` score: name similarity plus proximity and same-state bonuses.

    Each candidate pairs a town with a word n-gram (``run``) of the input name that may refer to it.
    """
    name = col("name")
    ngram = col("run")
    town_name = col("town.name")
    # Count a transposition as one edit, although its Levenshtein distance is two.
    is_anagram = sort_array(split(ngram, "")) == sort_array(split(town_name, ""))
    edit_distance = levenshtein(ngram, town_name) / when(
        (length(ngram) == length(town_name)) & is_anagram, 2
    ).otherwise(1)
    edit_similarity = 1 - edit_distance / greatest(length(ngram), length(town_name))
    # Extra words are penalized at a quarter of the weight of character edits.
    extra_word_penalty = (1 - try_divide(length(ngram), length(name))) / 4
    scored_df = candidates_df.withColumn(
        "similarity", pushdown_barrier(edit_similarity - extra_word_penalty)
    ).withColumns(
        {
            "method": when(name == town_name, "exact")
            .when(ngram == town_name, "embellished")
            .otherwise("misspelt"),
            "distance_km": distance_km(("lat", "lng"), ("town.lat", "town.lng")),
        }
    )
    is_near = col("distance_km") <= NEAR_KM
    is_same_state = col("state") == col("town.state")
    # A similar name far away is a different town, so misspellings fall back to state only if coordinates are missing.
    is_location_match = when(ngram == town_name, is_near | is_same_state).otherwise(
        coalesce(is_near, is_same_state)
    )
    is_accepted = (name == town_name) | (
        is_location_match & (col("similarity") >= MIN_SIMILARITY)
    )
    bonus = when(is_near, 0.1).otherwise(0) + when(is_same_state, 0.1).otherwise(0)
    return scored_df.where(is_accepted).withColumn("merit", col("similarity") + bonus)
