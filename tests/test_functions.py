from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from starloom.functions.dates import (
    calendar_columns,
    parse_purchase_date,
    parse_purchase_timestamp,
)
from starloom.functions.geo import distance_km
from starloom.functions.money import cents
from starloom.functions.text import descending_sort_key, normalize_text, is_non_empty
from tests.support import make_df, session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Map each value to the result of an expression over column ``x``, with ANSI mode on and off."""

    def evaluate_expression(expression, values, dtype="string"):
        return dict(
            make_df(spark, [(value,) for value in values], f"x {dtype}")
            .select("x", expression)
            .collect()
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_date_is_parsed_from_first_ten_characters_if_valid(evaluate):
    expected = dict.fromkeys(
        ["2024-02-29", "2024-02-29 10:00:00", "2024-02-29T25", "2024-02-291"],
        date(2024, 2, 29),
    )
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2024",
            "2023-02-29",
            "2024-2-9 1:00",
            " 2024-02-29",
            "0000-00-00",
            "unknown",
        ]
    )
    assert evaluate(parse_purchase_date("x"), expected) == expected


def test_timestamp_requires_exact_format_and_is_timezone_naive(evaluate):
    invalid_suffixes = [
        "",
        "T02:30:00",
        " 02:30",
        " 24:00:00",
        " 02:30:60",
        " 02:30:00.5",
        " 02:30:00Z",
        " 02:30:00\n",
    ]
    expected = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | {
        f"2024-03-10{suffix}": None for suffix in invalid_suffixes
    }
    assert evaluate(parse_purchase_timestamp("x"), expected) == expected


def test_calendar_columns_use_calendar_year_and_iso_week(evaluate):
    expected = {
        date(2017, 1, 1): (20170101, "2017-01-01", 2017, 1, 1, "January", 1, 1, 52),
        date(2018, 12, 31): (20181231, "2018-12-31", 2018, 4, 12, "December", 31, 2, 1),
        None: (None,) * 9,
    }
    assert (
        evaluate(struct(*calendar_columns(col("x")).values()), expected, "date")
        == expected
    )


def test_cents_round_half_away_from_zero(evaluate):
    expected = {0.125: 13, -0.125: -13, 19.99: 1999, None: None, float("inf"): None}
    assert evaluate(cents("x"), expected, "double") == expected


def test_whitespace_counts_as_non_empty(evaluate):
    assert evaluate(is_non_empty("x"), [None, "", " "]) == {
        None: False,
        "": False,
        " ": True,
    }


def test_normalize_text_strips_accents_lowercases_and_collapses_whitespace(evaluate):
    expected = {
        " SÃO\t\r\n Luís ": "sao luis",
        "sa\N{COMBINING TILDE}o": "sao",
        "Øst": "øst",
        " ": "",
        None: None,
    }
    assert evaluate(normalize_text("x"), expected) == expected


def test_descending_sort_key_reverses_binary_sort_order(evaluate):
    texts = ["", " ", "2024", "2024-01", "2024\x00", "z", "é", "\N{GRINNING FACE}"]
    assert sorted(texts, key=evaluate(descending_sort_key("x"), texts).get) == sorted(
        texts, key=str.encode, reverse=True
    )


def test_distance_handles_antimeridian_and_is_null_for_invalid_coordinates(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 0.0, -10.0, 180.0),
        (91.0, 0.0, 0.0, 0.0),
        (None, 0.0, 0.0, 0.0),
    ]
    pairs_df = make_df(spark, pairs, "a double, b double, c double, d double")
    distances_df = pairs_df.select(distance_km(("a", "b"), ("c", "d")))
    assert [km and round(km) for (km,) in distances_df.collect()] == [
        111,
        20015,
        None,
        None,
    ]
