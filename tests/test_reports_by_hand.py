"""Test each report on a small input against results calculated by hand from its definition."""

from datetime import date, timedelta
from math import pi

from starloom.reports import buyers, geography, products, sellers, subtotals, trends
from tests.support import assert_same_rows, item, make_raw_df, collect_sorted_rows

KM_PER_DEGREE = 6371 * pi / 180


def day(offset):
    """Return the date `offset` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def bought(buyer_id, day_offset, order_id="o1", revenue=None):
    return item(
        order_id,
        str(day(day_offset)),
        customer_unique_id=buyer_id,
        item_revenue=revenue,
    )


def test_rfm_scores_assign_minimum_rank_to_ties(spark):
    rows = [
        bought("a", 0, revenue=1.0),
        bought("b", 0, revenue=2.0),
        bought("c", 5, revenue=2.0),
    ]
    rows += [
        bought("d", 9, revenue=2.0),
        bought("e", 9, revenue=4.0),
        bought("e", 1, "o2"),
        bought("", 20),
    ]
    assert collect_sorted_rows(buyers.compute_rfm_scores(make_raw_df(spark, rows))) == [
        ("a", 9, 1, 100, 1, 1, 1),
        ("b", 9, 1, 200, 1, 1, 2),
        ("c", 4, 1, 200, 3, 1, 2),
        ("d", 0, 1, 200, 4, 1, 2),
        ("e", 0, 2, 400, 4, 5, 5),
    ]


def test_cohort_retention_uses_calendar_months(spark):
    rows = [bought("a", 30, revenue=1.0), bought("a", 31, revenue=2.0)]
    rows += [bought("b", 0), bought("b", 60), bought("c", 31)]
    assert collect_sorted_rows(
        buyers.compute_cohort_retention(make_raw_df(spark, rows))
    ) == [
        (202401, 0, 2, 2, 1.0, 1.0),
        (202401, 1, 2, 1, 0.5, 2.0),
        (202401, 2, 2, 1, 0.5, 0.0),
        (202402, 0, 1, 1, 1.0, 0.0),
    ]


def test_orders_are_numbered_by_timestamp_then_id(spark):
    rows = [
        bought("a", 0, "z"),
        bought("a", 8, "z"),
        bought("a", 3, "y"),
        bought("a", 3, "x"),
        bought("a", 1, ""),
    ]
    assert collect_sorted_rows(
        buyers.compute_purchase_intervals(make_raw_df(spark, rows))
    ) == [
        ("a", "x", day(3), 2, 3, 3),
        ("a", "y", day(3), 3, 0, 3),
        ("a", "z", day(0), 1, None, 0),
    ]


def test_next_abc_class_starts_after_exactly_80_and_95_percent(spark):
    revenues = {"a": 40.0, "b": 40.0, "c": 15.0, "d": 5.0, "free": 0.0, "refund": -9.0}
    raw_df = make_raw_df(
        spark,
        [
            item(product_id=product, item_revenue=amount)
            for product, amount in revenues.items()
        ],
    )
    assert collect_sorted_rows(products.classify_products_abc(raw_df)) == [
        ("a", 1, 4_000, 4_000, "A"),
        ("b", 2, 4_000, 8_000, "A"),
        ("c", 3, 1_500, 9_500, "B"),
        ("d", 4, 500, 10_000, "C"),
    ]
    assert collect_sorted_rows(products.get_top_products(raw_df, places=1)) == [
        (None, 1, "a", 1, 4_000)
    ]


def test_growth_requires_positive_revenue_in_comparison_month(spark):
    revenues = {
        "2023-01": 1.0,
        "2023-02": 1.5,
        "2023-04": 3.0,
        "2023-12": 0.0,
        "2024-01": 4.0,
    }
    raw_df = make_raw_df(
        spark,
        [
            item(at=f"{month}-15", item_revenue=amount)
            for month, amount in revenues.items()
        ],
    )
    assert collect_sorted_rows(
        products.compute_category_growth(raw_df),
        "month_key",
        "month_growth",
        "year_growth",
    ) == [
        (202301, None, None),
        (202302, 0.5, None),
        (202304, None, None),
        (202312, None, None),
        (202401, None, 3.0),
    ]


def test_orders_are_bucketed_by_floor_of_minimum_review_score(spark):
    scores = [("a", 5.0), ("a", 2.5), ("b", 5.5), ("c", None), ("d", 0.5), ("", 1.0)]
    raw_df = make_raw_df(
        spark, [item(order_id, review_score=score) for order_id, score in scores]
    )
    assert collect_sorted_rows(products.compute_review_distribution(raw_df)) == [
        (None, 4, 0, 1, 0, 0, 1, 2)
    ]
    assert_same_rows(
        sellers.build_seller_scorecards(raw_df),
        [("s1", 6, 4, 1, 1, 0.0, 3, 8.5 / 3, 1 / 3, day(0), day(0))],
    )


def test_rolling_7_and_30_day_windows_include_current_day(spark):
    raw_df = make_raw_df(
        spark,
        [
            bought("a", 0, revenue=1.0),
            bought("b", 0),
            bought("b", 2),
            bought("c", 32, revenue=2.0),
        ],
    )
    active_by_date = {
        row[0]: row[1:] for row in collect_sorted_rows(trends.active_buyers(raw_df))
    }
    expected = {
        0: (2, 2, 2),
        2: (1, 2, 2),
        6: (0, 2, 2),
        7: (0, 1, 2),
        9: (0, 0, 2),
        29: (0, 0, 2),
        30: (0, 0, 1),
    }
    assert (
        len(active_by_date) == 33
        and {offset: active_by_date[day(offset)] for offset in expected} == expected
    )
    revenue_by_date = {
        row[0]: row[1:]
        for row in collect_sorted_rows(trends.compute_daily_revenue(raw_df))
    }
    assert [revenue_by_date[day(offset)] for offset in (6, 7, 32)] == [
        (0, 0, 100, 100),
        (0, 0, 0, 100),
        (1, 200, 200, 300),
    ]


def test_sellers_churn_in_empty_month_and_reactivate_afterwards(spark):
    seller_months = [("a", "01"), ("b", "01"), ("a", "02"), ("a", "04"), ("c", "04")]
    raw_df = make_raw_df(
        spark,
        [
            item(at=f"2024-{month}-09", seller_id=seller)
            for seller, month in seller_months
        ],
    )
    assert collect_sorted_rows(trends.compute_seller_churn(raw_df)) == [
        (202401, 2, 2, 0, 0, 0),
        (202402, 1, 0, 1, 0, 1),
        (202403, 0, 0, 0, 0, 1),
        (202404, 2, 1, 0, 1, 0),
    ]


def test_detects_volume_anomalies_against_weekday_baseline(spark):
    daily_counts = {offset: 10 if offset % 7 == 6 else 100 for offset in range(35)} | {
        14: 0,
        15: 200,
        16: 49,
        17: 50,
    }
    raw_df = make_raw_df(
        spark,
        [
            bought("a", offset)
            for offset, count in daily_counts.items()
            for _ in range(count)
        ],
    )
    expected = [
        (day(14), 0, 100, "missing"),
        (day(15), 200, 100, "high"),
        (day(16), 49, 100, "low"),
    ]
    assert collect_sorted_rows(trends.detect_volume_anomalies(raw_df)) == expected


def test_hourly_demand_requires_exact_timestamp_format_and_ignores_dst(spark):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-17 02:59:59",
        "2024-03-10",
        "2024-03-10T02:30:00",
    ]
    demand_df = trends.compute_hourly_demand(
        make_raw_df(spark, [item(at=ts, item_revenue=1.5) for ts in timestamps])
    )
    assert demand_df.count() == 168 and collect_sorted_rows(
        demand_df.where("items > 0")
    ) == [(1, 2, 2, 1, 3.0)]


def test_rollup_counts_order_spanning_two_months_once_per_year(spark):
    raw_df = make_raw_df(
        spark,
        [item(at=ts, item_revenue=2.0) for ts in ("2024-03-31", "2024-04-01", "junk")],
    )
    assert collect_sorted_rows(subtotals.build_calendar_rollup(raw_df)) == [
        ("month", 2024, 1, 3, 1, 1, 2, 0),
        ("month", 2024, 2, 4, 1, 1, 2, 0),
        ("quarter", 2024, 1, None, 1, 1, 2, 0),
        ("quarter", 2024, 2, None, 1, 1, 2, 0),
        ("total", None, None, None, 2, 1, 4, 0),
        ("year", 2024, None, None, 2, 1, 4, 0),
    ]


def test_cube_distinguishes_null_category_from_subtotal(spark):
    rows = [
        item(customer_state="AA"),
        item(product_id="p2", product_category_name="", item_revenue=3.0),
    ]
    assert collect_sorted_rows(
        subtotals.build_category_state_cube(make_raw_df(spark, rows))
    ) == [
        ("both", None, "AA", 1, 1, 0),
        ("both", "", "AA", 1, 1, 3),
        ("category", None, None, 1, 1, 0),
        ("category", "", None, 1, 1, 3),
        ("state", None, "AA", 2, 1, 3),
        ("total", None, None, 2, 1, 3),
    ]


def test_historical_sales_are_attributed_to_current_seller_state(spark):
    rows = [
        item(
            at="2024-01-01 10:00:00",
            seller_state="AA",
            item_revenue=1.0,
            freight_value=4.0,
        )
    ] * 3
    rows += [
        item(
            at="2024-02-01 10:00:00",
            seller_state="BB",
            item_revenue=5.0,
            customer_id="c2",
            customer_state="CC",
        )
    ]
    raw_df = make_raw_df(spark, rows)
    assert collect_sorted_rows(
        sellers.compare_historical_and_current_states(raw_df)
    ) == [("AA", "BB", 1, 3, 300), ("BB", "BB", 1, 1, 500)]
    assert collect_sorted_rows(geography.compute_trade_flows(raw_df)) == [
        ("BB", None, 3, 3, 4, 0.75),
        ("BB", "CC", 1, 5, None, 0.25),
    ]


def test_freight_is_bucketed_by_distance_along_equator(spark):
    shipments = [(1.0, 1.0), (2.0, 4.0), (3.0, None), (181.0, 7.0)]
    equator_coords = {"seller_lat": 0.0, "seller_lng": 0.0, "cust_lat": 0.0}
    raw_df = make_raw_df(
        spark,
        [
            item(cust_lng=lng, freight_value=freight, **equator_coords)
            for lng, freight in shipments
        ],
    )
    expected = [
        (0, 2, 1.5 * KM_PER_DEGREE, 2.5, 2.5),
        (250, 1, 3 * KM_PER_DEGREE, None, None),
        (None, 1, None, 7, 7),
    ]
    assert_same_rows(
        geography.summarize_freight_by_distance(raw_df).drop("mean_score"), expected
    )


def test_nearest_seller_is_within_50_km_with_ties_broken_by_lowest_id(spark):
    seller_lngs = {"b": 0.1, "a": -0.1}
    customer_lngs = {"between": 0.0, "near": 0.54, "far": 0.56}
    rows = [
        item(customer_id=None, seller_id=seller, seller_lat=0.0, seller_lng=lng)
        for seller, lng in seller_lngs.items()
    ]
    rows += [
        item(customer_id=customer, cust_lat=0.0, cust_lng=lng)
        for customer, lng in customer_lngs.items()
    ]
    expected = [("between", "a", 11_119), ("far", None, None), ("near", "b", 48_926)]
    assert (
        collect_sorted_rows(geography.find_nearest_sellers(make_raw_df(spark, rows)))
        == expected
    )
