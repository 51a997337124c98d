import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starloom.mining import centrality, queries
from starloom.mining.baskets import find_product_pairs
from starloom.mining.catalogs import find_similar_catalogs
from starloom.mining.identity import resolve_identities
from starloom.mining.sampling import sample_orders
from starloom.mining.sketches import ID_COLUMNS, find_heavy_hitters
from starloom.sources.inputs import raw_orders
from tests.support import (
    assert_same_rows,
    item,
    make_raw_df,
    collect_sorted_rows,
    run_duckdb_query,
)

DATA_DIR_FIXTURES = ["data_dir", "messy_dir", "empty_dir"]


def generate_sales(spark, num_rows, **overrides):
    """Generate sales rows, overriding default column values with SQL expressions over the row number ``id``."""
    expressions = {name: f"'{value}'" for name, value in item().items()} | overrides
    return spark.range(num_rows).selectExpr(
        *(f"string({value}) AS {name}" for name, value in expressions.items())
    )


def compute_reference_pagerank(folder):
    baskets = defaultdict(set)
    adjacency = defaultdict(Counter)
    for order, product in run_duckdb_query(
        folder, "SELECT order_id, product_id FROM order_sales"
    ):
        baskets[order].add(product)
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            adjacency[a][b] += 1
    scores = {product: 1 / len(adjacency) for product in adjacency}
    for _ in range(20):
        contributions = {
            product: scores[product] / weights.total()
            for product, weights in adjacency.items()
        }
        scores = {
            a: 0.15 / len(adjacency)
            + 0.85
            * sum(contributions[b] * weight for b, weight in adjacency[a].items())
            for a in adjacency
        }
    return [
        (product, len(adjacency[product]), score) for product, score in scores.items()
    ]


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_copurchase_rank_matches_reference_pagerank(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(
        queries.product_copurchase_rank(spark, folder),
        compute_reference_pagerank(folder),
    )


def test_copurchase_rank_is_exact_with_large_basket_aggregation(
    spark, as_if_large, messy_dir, monkeypatch
):
    monkeypatch.setattr(centrality, "SMALL_BASKET", 2)
    assert_same_rows(
        queries.product_copurchase_rank(spark, messy_dir),
        compute_reference_pagerank(messy_dir),
    )


def test_product_pairs_avoid_pair_explosion_on_large_basket(spark):
    large_basket_df = generate_sales(spark, 100_000, order_id="'huge'", product_id="id")
    small_basket_df = generate_sales(spark, 2, order_id="'small'", product_id="id")
    assert collect_sorted_rows(
        find_product_pairs(large_basket_df.union(small_basket_df))
    ) == [("0", "1", 2, 2, 2, 1.0, 1.0, 1.0)]


def test_similar_catalogs_avoid_pair_explosion_on_product_shared_by_all_sellers(spark):
    sales_df = generate_sales(
        spark, 200_000, seller_id="id div 2", product_id="if(id % 2 = 0, -1, id)"
    )
    duplicate_catalog_df = generate_sales(
        spark, 2, seller_id="'twin'", product_id="if(id = 0, -1, 15)"
    )
    assert collect_sorted_rows(
        find_similar_catalogs(sales_df.union(duplicate_catalog_df))
    ) == [("7", "twin", 2, 1.0)]


def test_identity_resolution_follows_long_chains_and_separates_account_and_person_ids(
    spark,
):
    accounts = [f"c{n:03}" for n in random.Random(0).sample(range(300), 300)]
    rows = [
        item(customer_id=account, customer_unique_id=f"u{n + k}")
        for n, account in enumerate(accounts)
        for k in (0, 1)
    ]
    rows += [
        item(customer_id="u5", customer_unique_id="c005"),
        item(customer_id="alone", customer_unique_id=""),
    ]
    expected = [(account, "c000", 300, 301) for account in accounts] + [
        ("u5", "u5", 1, 1),
        ("alone", "alone", 1, 0),
    ]
    assert_same_rows(resolve_identities(make_raw_df(spark, rows)), expected)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_distinct_buyer_estimates_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_sql = """SELECT customer_state, label, count(*), count(DISTINCT customer_unique_id)
               FROM buyer_sales, unnest([left(stamp, 7), left(stamp, 4), 'all']) AS periods(label) GROUP BY ALL"""
    pairs = zip(
        collect_sorted_rows(queries.approx_distinct_buyers(spark, folder)),
        collect_sorted_rows(run_duckdb_query(folder, exact_sql)),
        strict=True,
    )
    for actual, expected in pairs:
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_price_quantiles_are_within_rank_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    prices_sql = "SELECT category, list(price ORDER BY price) FROM sales JOIN categories USING (product_id)"
    prices = dict(
        run_duckdb_query(
            folder, f"{prices_sql} WHERE price IS NOT NULL GROUP BY category"
        )
    )
    result = collect_sorted_rows(queries.approx_price_quantiles(spark, folder))
    assert_same_rows(
        [row[:2] for row in result],
        [(name, len(values)) for name, values in prices.items()],
    )
    for category, count, *estimates in result:
        for quantile, price in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(prices[category], price) + 1
            max_rank = bisect_right(prices[category], price)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_heavy_hitters(estimates, exact_counts):
    total_rows = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= total_rows / 500
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            exact_counts[value] >= total_rows / 1000
            and abs(estimate - exact_counts[value]) <= total_rows / 1000
        )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_hot_keys_are_detected_for_each_id_column(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result = collect_sorted_rows(queries.approx_hot_keys(spark, folder))
    for column in ID_COLUMNS:
        exact_counts = Counter(
            dict(
                run_duckdb_query(
                    folder, f"SELECT {column}, count(*) FROM raw_orders GROUP BY ALL"
                )
            )
        )
        assert_heavy_hitters(
            {value: count for name, value, count in result if name == column},
            exact_counts,
        )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(600_000).selectExpr(
        "string(if(id % 499 < 40, id % 499, if(id % 1009 = 0, -1, id))) AS key"
    )
    estimates = {
        row.id_value: row.row_estimate
        for row in find_heavy_hitters(keys_df, ["key"]).collect()
    }
    assert_heavy_hitters(estimates, Counter(keys_df.toArrow()["key"].to_pylist()))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_stratified_sample_selects_ten_percent_of_whole_orders_per_month(
    spark, request, as_if_large, folder
):
    folder = request.getfixturevalue(folder)
    totals_sql = "SELECT order_id, min(month_key), count(*), coalesce(sum(item_revenue), 0) FROM order_sales GROUP BY ALL"
    orders = {row[0]: row for row in run_duckdb_query(folder, totals_sql)}
    result = collect_sorted_rows(queries.stratified_order_sample(spark, folder))
    assert_same_rows(
        result, [orders[order_id] for order_id in {row[0] for row in result}]
    )
    orders_per_month = Counter(row[1] for row in orders.values())
    assert Counter(row[1] for row in result) == {
        month: math.ceil(count / 10) for month, count in orders_per_month.items()
    }


def test_sample_depends_on_the_seed_and_not_on_row_order(spark, data_dir):
    raw_df = raw_orders(spark, data_dir)
    sampled_ids = collect_sorted_rows(sample_orders(raw_df), "order_id")
    assert sampled_ids == collect_sorted_rows(
        sample_orders(raw_df.repartition(5)), "order_id"
    )
    assert sampled_ids != collect_sorted_rows(sample_orders(raw_df, seed=1), "order_id")
