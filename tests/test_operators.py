"""Test that each operator matches its naive equivalent and distributes a hot key across several tasks."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    first,
    last,
    lead,
    median,
    row_number,
)

from starloom.operators import nearest, ordering
from starloom.operators.as_of import as_of_join
from starloom.operators.components import connected_components
from starloom.operators.joins import (
    hot_keys,
    join_null_safe,
    lookup,
    prepare_bucketed_join,
    tiled_join,
)
from starloom.operators.ordering import OrderedGroups, with_surrogate_key
from starloom.operators.quantiles import exact_median
from starloom.operators.relational import latest_per_key
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    find_shuffled_scans,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have the key ``hot`` and 10% have a null key."""
    return spark.range(1200, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 > 1 THEN string(id % 97) END AS key",
        "if(id % 7 = 0 OR id BETWEEN 300 AND 900, NULL, id % 13) AS value",
    )


def max_partition_fraction(df):
    sizes = [len(partition) for partition in df.rdd.glom().collect()]
    return max(sizes) / sum(sizes)


def test_latest_per_key_breaks_ties_and_sorts_nulls_last(spark):
    rows = [
        ("a", "2", None),
        ("a", "2", "y"),
        ("a", "2", "x"),
        ("a", "10", "w"),
        ("a", None, "v"),
        ("b", None, None),
    ]
    latest_df = latest_per_key(
        make_df(spark, rows, "key string, at string, detail string"),
        "key",
        "at",
        ["detail"],
    )
    assert collect_sorted_rows(latest_df) == [("a", "2", "x"), ("b", None, None)]


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    assert (
        "Partial"
        in get_physical_plan(latest_per_key(skewed, "key", "id", [])).split("Exchange")[
            1
        ]
    )


def test_surrogate_keys_are_dense_in_byte_order_across_partitions(as_if_large, skewed):
    keyed_df = with_surrogate_key(
        skewed.selectExpr("string(id) AS id"), ["id"], "key", after=5
    )
    assert collect_sorted_rows(keyed_df, "key", "id") == list(
        enumerate(sorted(map(str, range(1200))), 6)
    )
    assert len(keyed_df.inputFiles()) == 8


def test_surrogate_keys_raise_on_overflow(spark):
    assert collect_sorted_rows(
        with_surrogate_key(spark.range(2), ["id"], "key", after=2**31 - 3)
    )[-1] == (1, 2**31 - 1)
    with pytest.raises(OverflowError):
        with_surrogate_key(spark.range(3), ["id"], "key", after=2**31 - 3)


def test_unskewed_groups_require_one_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 30)
    ranked_df = (
        OrderedGroups.sort_many(df, ["key"], [desc("id")])
        .with_measures(place=ordering.position())
        .rows()
    )
    assert get_physical_plan(ranked_df).count("Exchange") == 1
    assert sorted(ranked_df.where("key = 9").collect()) == [
        (9, 9, 4),
        (39, 9, 3),
        (69, 9, 2),
        (99, 9, 1),
    ]


@pytest.mark.parametrize(
    "method, groups", [("sort", ["key"]), ("sort", []), ("sort_many", ["key"])]
)
def test_measures_match_native_window_functions(as_if_large, skewed, method, groups):
    predicate = ~col("id").between(100, 500)
    actual_df = (
        getattr(OrderedGroups, method)(skewed, groups, [desc("id")])
        .where(predicate)
        .with_measures(
            position=ordering.position(),
            size=ordering.group_size(),
            running=ordering.running_sum("id"),
            whole=ordering.group_sum("value"),
            before=ordering.previous_value("value"),
            after=ordering.next_value("id"),
            opening=ordering.first("id"),
        )
        .rows()
    )
    group_window = Window.partitionBy(*groups)
    ordered_window = group_window.orderBy(desc("id"))
    expected_df = skewed.where(predicate).select(
        "*",
        row_number().over(ordered_window),
        F.count("*").over(group_window),
        F.sum("id").over(ordered_window),
        F.sum("value").over(group_window),
        last("value", ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead("id").over(ordered_window),
        first("id").over(ordered_window),
    )
    assert_same_rows(actual_df, expected_df)
    assert max_partition_fraction(actual_df) < 0.5


def test_median_is_exact(as_if_large, skewed):
    expected_df = skewed.where("value IS NOT NULL").groupBy("key").agg(median("value"))
    assert_same_rows(exact_median(skewed, ["key"], "value", "median"), expected_df)


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, as_if_large):
    history_rows = [
        ("a", 10, "old"),
        ("a", 20, None),
        ("a", 30, "new"),
        ("a", None, "undated"),
        (None, 1, "nobody"),
    ]
    expected = [
        ("a", 9, None, None),
        ("a", 10, 10, "old"),
        ("a", 25, 20, None),
        ("a", 99, 30, "new"),
    ]
    expected += [
        ("a", 99, 30, "new"),
        ("a", None, None, None),
        (None, 5, None, None),
        ("b", 50, None, None),
    ]
    probe_df = make_df(spark, [row[:2] for row in expected], "key string, asked int")
    history_df = make_df(spark, history_rows, "key string, since int, detail string")
    assert_same_rows(
        as_of_join(probe_df, history_df, "key", "asked", "since"), expected
    )


def test_hot_keys_include_null_and_scale_salt_count_with_frequency(as_if_large, skewed):
    assert hot_keys(skewed, ["key", "id"]) == {"key": {"hot": 64, None: 48}}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_native_join(spark, as_if_large, skewed, how, null_safe):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("5", 4), ("unused", 5)],
        "key string, found int",
    )
    expected_df = (
        join_null_safe(skewed, lookup_df, ["key"], how)
        if null_safe
        else skewed.join(lookup_df, "key", how)
    )
    assert_same_rows(lookup(skewed, lookup_df, "key", how, null_safe), expected_df)


@pytest.mark.parametrize("input_tasks", [1, 8])
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large, input_tasks
):
    duplicates_df = spark.range(800, numPartitions=input_tasks).selectExpr(
        "id div 1000 AS key"
    )
    joined_df = lookup(duplicates_df, spark.range(5).toDF("key"), "key")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.25


def test_lookup_materializes_only_shuffled_input_before_salting(
    spark, as_if_large, skewed
):
    lookup_df = spark.range(3).selectExpr("string(id) AS key")
    assert not lookup(skewed, lookup_df, "key").inputFiles()
    assert lookup(skewed.repartition("value"), lookup_df, "key").inputFiles()


def test_lookup_does_not_materialize_input_without_hot_keys(spark, as_if_large, skewed):
    assert not lookup(skewed.repartition("value"), spark.range(3), "id").inputFiles()


@pytest.mark.parametrize("key", ["key", "id"])
def test_bucketed_join_matches_native_join_without_reshuffling(
    as_if_large, skewed, key
):
    lookup_df = skewed.select(key).distinct()
    joined_df = prepare_bucketed_join(skewed, key)(lookup_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, key))
    assert (
        find_shuffled_scans(joined_df) == [] and max_partition_fraction(joined_df) < 0.3
    )


def test_lookup_broadcasts_a_small_table(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, spark.range(5), "id")
    )


def test_tiled_join_matches_native_join_and_distributes_hot_key(as_if_large, skewed):
    left_df = skewed.where("id < 200").select("key", "id")
    right_df = skewed.where("id > 1100").selectExpr("key", "id AS other")
    joined_df = tiled_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.3


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [
        (999, 200 + n) for n in range(40)
    ]
    expected = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        expected = [group for group in expected if not group & endpoints] + [
            endpoints.union(*(g for g in expected if g & endpoints))
        ]
    labels_df = connected_components(
        make_df(spark, [*edges, (500, 500), (None, 1)], "a int, b int")
    )
    actual = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual)


def test_nearest_site_matches_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_SITES", 3)
    rng = random.Random(2)

    def generate_points(count, spread):
        centres = rng.choices(
            [(0.0, 0.0), (-23.5, -46.6), (12.0, 180.0), (89.5, 30.0)], k=count
        )
        jittered = (
            (lat + rng.uniform(-spread, spread), lng + rng.uniform(-spread, spread))
            for lat, lng in centres
        )
        return [(min(lat, 90.0), (lng + 180) % 360 - 180) for lat, lng in jittered]

    def haversine_metres(start, end):
        (lat1, lng1), (lat2, lng2) = (
            map(math.radians, point) for point in (start, end)
        )
        haversine = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
        )
        return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))

    site_coords = (
        generate_points(150, 0.2)
        + generate_points(150, 0.001)
        + [(50.0, 10.1000001), (50.0, 9.9), (50.0, 9.9)]
    )
    query_points = (
        generate_points(200, 0.9) + generate_points(50, 0.001) + [(50.0, 10.0)] * 2
    )
    site_rows = [(n, *coords) for n, coords in enumerate(site_coords)]
    sites_df = make_df(
        spark, [*site_rows, (-1, 360.0, 0.0)], "site int, lat double, lng double"
    )
    expected = [(None, 1.0, None, None), (0.0, 360.0, None, None)]
    for point in query_points:
        distance, site = min(
            (haversine_metres(point, coords), n) for n, coords in enumerate(site_coords)
        )
        expected.append(
            (*point, site, distance) if distance <= 50_000 else (*point, None, None)
        )
    points_df = make_df(spark, [row[:2] for row in expected], "lat double, lng double")
    assert_same_rows(nearest.join_nearest_site(points_df, sites_df, 50_000), expected)
