"""Test models for holdout accuracy, leakage of future data, and handling of invalid or missing input."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from starloom.models import queries
from starloom.models.categories import suggest_categories
from starloom.models.clusters import cluster_delivery_zones
from starloom.models.demand import forecast_demand
from starloom.models.freight import predict_freight
from starloom.models.recommendations import recommend
from starloom.models.returning_buyers import predict_repeat_purchase
from starloom.models.reviews import predict_review_risk
from starloom.models.shipping import shipping_km
from starloom.registry import get_package_queries
from starloom.runtime.parallel import map_concurrently
from starloom.sources.inputs import raw_orders
from tests.support import (
    assert_same_rows,
    item,
    make_raw_df,
    collect_sorted_rows,
    run_duckdb_query,
    write_tables,
)

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)
ADVENT = date(2024, 12, 4)


def compute_roc_auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = np.asarray(labels, dtype=bool)
    return (ranks[positives].mean() - (positives.sum() + 1) / 2) / (~positives).sum()


def since(start_date):
    return col("order_purchase_timestamp") >= str(start_date)


@pytest.fixture(params=["data_dir", "messy_dir"])
def any_dir(request):
    if request.param == "messy_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_review_risk_covers_holdout_orders_and_meets_auc_threshold(spark, any_dir):
    result = collect_sorted_rows(queries.low_review_classifier(spark, any_dir))
    holdout_sql = f"""SELECT order_id, min(review_score) <= 2 FROM dated_sales WHERE order_id <> ''
                GROUP BY order_id HAVING min(sale_date) >= '{JULY}'"""
    assert_same_rows(
        [row[:2] for row in result], run_duckdb_query(any_dir, holdout_sql)
    )
    assert all(0 <= risk <= 1 for _, _, risk in result)
    labeled_scores = [row[1:] for row in result if row[1] is not None]
    if len(labeled_scores) >= 1000:
        assert compute_roc_auc(*zip(*labeled_scores)) >= 0.72


def test_review_risk_does_not_leak_holdout_reviews(spark, data_dir):
    raw_df = raw_orders(spark, data_dir)
    expected = collect_sorted_rows(
        predict_review_risk(raw_df, JULY), "order_id", "risk"
    )
    is_holdout = col("order_id").isin([order_id for order_id, _ in expected])
    modified_df = raw_df.withColumn(
        "review_score", when(is_holdout, 1.0).otherwise(col("review_score"))
    )
    assert_same_rows(
        predict_review_risk(modified_df.repartition(3), JULY).select(
            "order_id", "risk"
        ),
        expected,
    )


def test_freight_predictions_cover_holdout_sales_and_beat_median_baseline(
    spark, any_dir
):
    result = collect_sorted_rows(queries.freight_cost_model(spark, any_dir))
    holdout_sql = f"SELECT order_id, product_id, seller_id, freight_value FROM dated_sales WHERE sale_date >= '{JULY}'"
    assert_same_rows(
        [row[:4] for row in result], run_duckdb_query(any_dir, holdout_sql)
    )
    assert all(0 <= row[4] < np.inf for row in result)
    actual, predicted = np.array([row[3:] for row in result if row[3] is not None]).T
    [(median,)] = run_duckdb_query(
        any_dir,
        f"SELECT median(freight_value) FROM dated_sales WHERE sale_date < '{JULY}'",
    )
    if len(actual) >= 1000:
        assert (
            np.abs(actual - predicted).mean() <= 0.65 * np.abs(actual - median).mean()
        )


@pytest.mark.parametrize("key", ["product_id", "seller_id"])
def test_freight_model_learns_free_shipping(spark, data_dir, key):
    freight_col = when(pmod(xxhash64(key), 3) == 0, 0.0).otherwise(col("freight_value"))
    raw_df = raw_orders(spark, data_dir).withColumn("freight_value", freight_col)
    median = raw_df.where(~since(JULY)).agg(F.median("freight_value")).first()[0]
    actual, predicted = np.array(
        collect_sorted_rows(
            predict_freight(raw_df, JULY).dropna(), "freight_value", "predicted_freight"
        )
    ).T
    assert np.abs(actual - predicted).mean() <= 0.65 * np.abs(actual - median).mean()


def test_long_shipping_distance_is_not_capped_and_increases_freight(spark):
    def make_shipment(degrees, ts):
        coordinates = {
            "seller_lat": 1.0,
            "seller_lng": 9.0,
            "cust_lat": 1.0 + degrees,
            "cust_lng": 9.0,
        }
        return item(at=ts, freight_value=1.05**degrees, **coordinates)

    raw_df = make_raw_df(
        spark,
        [
            *(make_shipment(degrees, "2024-01-01") for degrees in range(80)),
            make_shipment(54, "2024-08-01"),
        ],
    )
    assert raw_df.where(since(JULY)).select(shipping_km()).first()[0] == pytest.approx(
        6_004.5, abs=0.1
    )
    assert predict_freight(raw_df, JULY).first().predicted_freight == pytest.approx(
        1.05**54, rel=0.01
    )


def test_freight_model_does_not_leak_holdout_amounts(spark, data_dir):
    raw_df = raw_orders(spark, data_dir)
    leakage_cols = (
        "freight_value",
        "item_revenue",
        "total_payment_value",
        "review_score",
    )
    modified_df = raw_df.withColumns(
        {name: when(since(JULY), 1.0).otherwise(col(name)) for name in leakage_cols}
    )
    assert_same_rows(
        *(
            predict_freight(df, JULY).drop("freight_value")
            for df in (raw_df, modified_df.repartition(3))
        )
    )


def test_category_suggestions_cover_splits_and_beat_majority_class_baseline(
    spark, any_dir
):
    result = collect_sorted_rows(queries.missing_category_classifier(spark, any_dir))
    splits = run_duckdb_query(
        any_dir,
        """SELECT product_id, if(product_category_name <> '', if(product_key % 5 = 0, 'test', 'train'), 'missing'),
                  product_category_name FROM dim_product""",
    )
    assert_same_rows(
        [row[:3] for row in result], [row for row in splits if row[1] != "train"]
    )
    train_counts = Counter(
        category for _, split, category in splits if split == "train"
    )
    assert {row[3] for row in result} <= set(train_counts)
    test_rows = [row[2:] for row in result if row[1] == "test"]
    if len(test_rows) >= 100:
        baseline = sum(
            category == train_counts.most_common(1)[0][0] for category, _ in test_rows
        )
        assert (
            sum(category == predicted for category, predicted in test_rows)
            >= 2 * baseline
        )


def test_category_suggestions_do_not_leak_holdout_labels(spark, data_dir):
    raw_df = raw_orders(spark, data_dir)
    expected = collect_sorted_rows(
        suggest_categories(raw_df), "product_id", "split_name", "predicted_category"
    )
    is_holdout = col("product_id").isin(
        [product for product, split, _ in expected if split == "test"]
    )
    label_cols = ("product_category_name", "product_category_name_eng")
    modified_df = raw_df.withColumns(
        {name: when(is_holdout, "other").otherwise(col(name)) for name in label_cols}
    )
    assert_same_rows(suggest_categories(modified_df).drop("category"), expected)


def test_repeat_purchase_model_covers_known_buyers_and_meets_auc_threshold(
    spark, any_dir
):
    result = collect_sorted_rows(queries.repeat_purchase_model(spark, any_dir))
    known_buyers_sql = f"""SELECT customer_unique_id, bool_or(sale_date BETWEEN '{OCTOBER}' AND '2024-12-29') FROM buyer_sales
                GROUP BY ALL HAVING min(sale_date) < '{OCTOBER}'"""
    assert_same_rows(
        [row[:2] for row in result], run_duckdb_query(any_dir, known_buyers_sql)
    )
    assert all(0 <= probability <= 1 for _, _, probability in result)
    if len(result) >= 1000:
        assert compute_roc_auc(*zip(*(row[1:] for row in result))) >= 0.58


def test_repeat_purchase_model_does_not_leak_future_sales(spark, data_dir):
    raw_df = raw_orders(spark, data_dir)
    assert_same_rows(
        *(
            predict_repeat_purchase(df, OCTOBER).drop("came_back")
            for df in (raw_df, raw_df.where(~since(OCTOBER)))
        )
    )


def test_recommendations_are_complete_exclude_past_purchases_and_beat_popularity_baseline(
    spark, any_dir
):
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    recommendations = defaultdict(dict)
    for buyer, product, day in run_duckdb_query(
        any_dir, "SELECT customer_unique_id, product_id, sale_date FROM buyer_sales"
    ):
        (past_purchases if day < JULY else future_purchases)[buyer].add(product)
    for buyer, rank, product in collect_sorted_rows(
        queries.product_recommendations(spark, any_dir)
    ):
        recommendations[buyer][product] = rank
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() <= past_purchases.keys()
    hits = baseline_hits = eligible_buyers = 0
    for buyer, products in past_purchases.items():
        candidates = [product for product in by_popularity if product not in products]
        assert list(recommendations[buyer].values()) == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert recommendations[buyer].keys() <= set(candidates)
        eligible_buyers += bool(future_purchases[buyer] - products)
        hits += bool(future_purchases[buyer] & recommendations[buyer].keys())
        baseline_hits += bool(future_purchases[buyer] & set(candidates[:10]))
    assert hits > baseline_hits or eligible_buyers < 200


def test_recommendations_find_unpurchased_products_for_high_volume_buyer(spark):
    rows = [
        item(customer_unique_id="trade", product_id=f"p{n:02}")
        for n in range(60)
        if n not in (25, 59)
    ]
    rows += [item(customer_unique_id="other", product_id=f"p{n}") for n in (25, 59)]
    result_df = recommend(make_raw_df(spark, rows), JULY).where(
        "customer_unique_id = 'trade'"
    )
    assert collect_sorted_rows(result_df, "place", "product_id") == [
        (1, "p25"),
        (2, "p59"),
    ]


def test_buyer_segments_have_low_within_cluster_variance(spark, any_dir):
    result = collect_sorted_rows(queries.buyer_segments(spark, any_dir))
    rfm_sql = """SELECT customer_unique_id, max(max(sale_date)) OVER () - max(sale_date), count(DISTINCT order_id),
                       greatest(sum(item_revenue), 0) FROM buyer_sales WHERE order_id <> '' GROUP BY 1"""
    assert_same_rows([row[:4] for row in result], run_duckdb_query(any_dir, rfm_sql))
    log_features = np.log1p([row[1:4] for row in result])
    segments = np.array([row[4] for row in result])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    inertia = sum(
        ((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum()
        for s in range(5)
    )
    assert inertia <= 0.4 * (points**2).sum()


def test_delivery_zones_assign_nearest_of_twelve_centroids_with_low_inertia(
    spark, any_dir
):
    result = collect_sorted_rows(queries.delivery_zone_clusters(spark, any_dir))
    valid_points_sql = """SELECT cust_lat, cust_lng, count(*) FROM sales
               WHERE abs(cust_lat) <= 90 AND abs(cust_lng) <= 180 GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in result], run_duckdb_query(any_dir, valid_points_sql)
    )
    zones = np.array(sorted({row[3:] for row in result}))
    assert list(zones[:, 0]) == list(range(12))
    assignments = np.array(result)
    points = assignments[:, :2]
    weights = assignments[:, 2]
    sq_dist_to_centroid = ((points - assignments[:, 4:]) ** 2).sum(axis=1)
    assert np.allclose(
        sq_dist_to_centroid,
        ((points[:, None] - zones[None, :, 1:]) ** 2).sum(axis=2).min(axis=1),
    )
    sq_dist_to_mean = ((points - np.average(points, axis=0, weights=weights)) ** 2).sum(
        axis=1
    )
    assert weights @ sq_dist_to_centroid <= 0.08 * weights @ sq_dist_to_mean


def test_each_point_is_a_centroid_when_there_are_fewer_points_than_zones(spark):
    rows = [item(cust_lat=lat, cust_lng=2.0) for lat in (1.0, 1.0, 3.0, 91.0, None)]
    assert collect_sorted_rows(cluster_delivery_zones(make_raw_df(spark, rows))) == [
        (1.0, 2.0, 2, 0, 1.0, 2.0),
        (3.0, 2.0, 1, 1, 3.0, 2.0),
    ]


def test_thirteen_points_at_very_different_distances_get_twelve_zones(spark):
    rows = [item(cust_lat=10.0**-n, cust_lng=0.0) for n in range(13)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    cluster_delivery_zones(make_raw_df(spark, rows)), "zone_no"
                )
            )
        )
        == 12
    )


def test_forecast_covers_four_weeks_and_beats_seasonal_naive_baseline(spark, any_dir):
    result = collect_sorted_rows(queries.category_demand_forecast(spark, any_dir))
    daily_sales_sql = "SELECT category, sale_date, count(*) FROM dated_sales JOIN categories USING (product_id) GROUP BY ALL"
    counts = Counter(
        {
            (category, day): count
            for category, day, count in run_duckdb_query(any_dir, daily_sales_sql)
        }
    )
    known_categories = {category for category, day in counts if day < ADVENT}
    horizon = [ADVENT + timedelta(n) for n in range(28)]
    assert_same_rows(
        [row[:3] for row in result],
        [
            (name, day, counts[name, day])
            for name in known_categories
            for day in horizon
        ],
    )
    assert all(0 <= row[3] < np.inf for row in result)
    if sum(row[2] for row in result) >= 250:
        baseline = [
            counts[name, ADVENT + timedelta((day - ADVENT).days % 7 - 7)]
            for name, day, _, _ in result
        ]
        actual, forecast = np.array([row[2:] for row in result]).T
        assert ((actual - forecast) ** 2).sum() < ((actual - baseline) ** 2).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_future_sales(spark):
    def make_sales(day, count):
        return [item(at=f"{day} 10:00:00")] * count

    history_dates = [ADVENT - timedelta(n) for n in range(1, 71)]
    rows = [
        row
        for day in history_dates
        for row in make_sales(day, 6 if day.weekday() == 0 else 4)
    ]
    for future_rows in ([], make_sales(ADVENT, 500)):
        result = forecast_demand(
            make_raw_df(spark, rows + future_rows), ADVENT
        ).collect()
        assert all(
            row.forecast == pytest.approx(4 if row.sale_date.weekday() else 6)
            for row in result
        )
        assert len(result) == 28


def test_forecast_is_robust_to_single_day_outlier(spark):
    rows = [
        item(at=str(ADVENT - timedelta(n)))
        for n in range(1, 71)
        for _ in range(5_000 if n == 9 else 10)
    ]
    assert all(
        9 < row.forecast < 12
        for row in forecast_demand(make_raw_df(spark, rows), ADVENT).collect()
    )


def run_all_models(spark, folder):
    models = get_package_queries("models")
    return map_concurrently(
        spark, lambda name: models[name](spark, folder).collect(), models
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert not any(run_all_models(spark, empty_dir).values())


@pytest.mark.parametrize("past_sales", [0, 1, 3])
def test_predictions_are_finite_with_minimal_training_data(spark, tmp_path, past_sales):
    train_rows = [
        item(
            f"o{n}",
            product_id=f"p{n}",
            product_category_name="a",
            freight_value=n + 1.0,
            review_score=n + 1.0,
        )
        for n in range(past_sales)
    ]
    invalid_values = {
        "price": float("nan"),
        "cust_lat": float("inf"),
        "freight_value": -1.0,
    }
    holdout_row = item("late", "2024-12-20 10:00:00", product_id="z", **invalid_values)
    results = run_all_models(
        spark, write_tables(tmp_path, raw_orders=[*train_rows, holdout_row])
    )
    assert results.pop("missing_category_classifier") == [
        ("z", "missing", None, "a" if past_sales else None)
    ]
    assert results.pop("product_recommendations") == []
    for name, rows in results.items():
        assert all(0 <= row[-1] < np.inf for row in rows), name
