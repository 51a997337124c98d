import random

import pytest
from pyspark.sql.functions import col

from starloom.plans.star import build_dimensions, build_fact_sales
from starloom.quality.queries import city_typo_matching
from starloom.quality.rejects import ReconciliationError, reconcile_load
from starloom.quality.towns import match_to_lookup
from starloom.sources.inputs import raw_orders
from tests.support import (
    assert_same_rows,
    item,
    make_raw_df,
    collect_sorted_rows,
    run_duckdb_query,
)


def test_reconciliation_reports_month_with_row_count_or_revenue_mismatch(spark):
    raw_df = make_raw_df(
        spark,
        [
            item(item_revenue=1.0),
            item(at="2024-02-01"),
            item(seller_id="", item_revenue=5.0),
        ],
    )
    fact_df = build_fact_sales(raw_df, build_dimensions(raw_df))
    assert collect_sorted_rows(reconcile_load(raw_df, fact_df)) == [
        (202401, 2, 1, 1, 600, 100, 500),
        (202402, 1, 1, 0, 0, 0, 0),
    ]
    with pytest.raises(ReconciliationError, match="202402"):
        reconcile_load(raw_df, fact_df.where("date_key < 20240201"))
    with pytest.raises(ReconciliationError, match="202401"):
        reconcile_load(
            raw_df, fact_df.withColumn("item_revenue", col("item_revenue") + 0.01)
        )


def make_seller_item(city, state, lat, lng=-40.0):
    return item(seller_city=city, seller_state=state, seller_lat=lat, seller_lng=lng)


def test_cities_are_matched_by_name_and_disambiguated_by_location(spark):
    # The city names and their misspellings are synthetic.
    cities = [
        ("São Velmar", "AA", -10.0),
        ("São Velmar", "BB", -20.0),
        ("Velmar", "AA", -10.1),
        ("Torrinha", "CC", -30.0),
        ("Ulmo", "CC", -30.1),
        ("Vila de São João do Alto Rio", "DD", 5.0),
    ]
    lookup_rows = [
        item(cust_city=city, cust_state=state, cust_lat=lat, cust_lng=-40.0)
        for city, state, lat in cities
    ]
    expected = {
        ("SAO-VELMAR", None, -20.1): ("BB", "São Velmar", "exact"),
        ("sao velmra", "AA", None): ("AA", "São Velmar", "misspelt"),
        ("by the river, " * 300 + "sao velmar (north)", "AA", -10.0): (
            "AA",
            "São Velmar",
            "embellished",
        ),
        ("torinja", "", -30.1): ("CC", "Torrinha", "misspelt"),
        ("torinha centro", None, -30.0): ("CC", "Torrinha", "misspelt"),
        ("vila de sao joao do alto rio centro", "DD", None): (
            "DD",
            "Vila de São João do Alto Rio",
            "embellished",
        ),
        ("torinha", "AA", -10.0): (None, None, "none"),
        ("torrinho", "CC", -10.0): (None, None, "none"),
        ("elsewhere", "CC", -30.0): (None, None, "none"),
        ("?", "CC", -30.0): (None, None, "none"),
    }
    matches_df = match_to_lookup(
        make_raw_df(
            spark, lookup_rows + [make_seller_item(*address) for address in expected]
        )
    )
    actual_df = matches_df.select("city", "matched_state", "matched_city", "method")
    assert_same_rows(
        actual_df, [(address[0], *match) for address, match in expected.items()]
    )


def test_injected_typos_are_matched_to_original_cities(spark, data_dir):
    rng = random.Random(0)
    cities_sql = """SELECT cust_city, cust_state, median(cust_lat), median(cust_lng) FROM raw_orders
               WHERE cust_city <> '' AND cust_state <> '' GROUP BY ALL ORDER BY ALL"""

    def inject_typo(name):
        pos = rng.randrange(len(name) - 1)
        prefix = name[:pos]
        first = name[pos]
        second = name[pos + 1]
        suffix = name[pos + 2 :]
        edits = [second, "w" + second, second + first, first + first + second]
        return rng.choice(
            [*(prefix + edit + suffix for edit in edits), f"{name} / old harbour"]
        )

    expected = {
        (inject_typo(city), *location): city
        for city, *location in run_duckdb_query(data_dir, cities_sql)
    }
    raw_df = raw_orders(spark, data_dir).union(
        make_raw_df(spark, [make_seller_item(*address) for address in expected])
    )
    result_df = match_to_lookup(raw_df).where("party = 'seller'")
    matched = {(row.city, row.state): row.matched_city for row in result_df.collect()}
    assert sum(
        matched[address[:2]] == city for address, city in expected.items()
    ) >= 0.98 * len(expected)


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_every_spelling_is_listed_once(spark, request, as_if_large, folder):
    folder = request.getfixturevalue(folder)
    spellings_sql = " UNION ALL ".join(
        f"SELECT '{party}', {party}_state, {party}_city, count(*) FROM raw_orders WHERE {party}_city <> '' GROUP BY ALL"
        for party in ("customer", "seller")
    )
    actual_df = city_typo_matching(spark, folder).select(
        "party", "state", "city", "row_count"
    )
    assert_same_rows(actual_df, run_duckdb_query(folder, spellings_sql))
