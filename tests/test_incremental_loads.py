from datetime import datetime

import pytest

from starloom.operators import joins
from starloom.plans import order_merge, stable_dimensions
from starloom.plans.monthly import load_monthly_sales, compute_monthly_totals
from starloom.plans.order_merge import MergedStar
from starloom.plans.orders import allocate_payments
from starloom.plans.stable_dimensions import StableKeyDimension
from starloom.plans.star import select_from_star
from starloom.runtime.scratch import materialize
from starloom.schemas import CUSTOMER
from starloom.sources.batch_tables import BatchConflictError
from starloom.sources.warehouse import Warehouse
from tests.support import (
    crash_after,
    make_feed_df,
    item,
    make_message,
    get_physical_plan,
    make_raw_df,
    collect_sorted_rows,
    scans_of_writes,
    read_stored_files,
)


def read_month_partition_files(warehouse, month):
    return {
        path: data
        for path, data in read_stored_files(warehouse.location).items()
        if f"month_key={month}" in path.parts
    }


def test_upsert_preserves_keys_ignores_late_rows_and_is_idempotent(spark, warehouse):
    def make_batch(*rows):
        return make_raw_df(
            spark,
            [
                item(at=ts, customer_id=customer_id, customer_city=city)
                for customer_id, ts, city in rows
            ],
        )

    customers = StableKeyDimension(warehouse, CUSTOMER)
    customers.upsert(
        make_batch(("m", "2024", "home"), ("x", "2024", "home"), ("y", "2024", "home")),
        0,
    )
    changes_df = make_batch(
        ("m", "2023", "late"),
        ("x", "2025", None),
        ("y", "2026", "home"),
        ("z", None, "new"),
        ("a", "", "new"),
    )
    for batch_id in (1, 1, 2):
        customers.upsert(changes_df, batch_id)
    customers.upsert(make_batch(("y", "2025", "late")), 3)
    assert collect_sorted_rows(
        customers.read_with_status(since=1),
        "customer_key",
        "customer_id",
        "customer_city",
        "status",
    ) == [
        (1, "m", "home", "unchanged"),
        (2, "x", None, "updated"),
        (3, "y", "home", "unchanged"),
        (4, "a", "new", "inserted"),
        (5, "z", "new", "inserted"),
    ]


def test_statuses_are_unchanged_after_batch_compaction(spark, warehouse):
    customers = StableKeyDimension(warehouse, CUSTOMER)
    customers.upsert(
        make_raw_df(spark, [item(customer_id="same"), item(customer_id="moved")]), 0
    )
    customers.upsert(
        make_raw_df(spark, [item(at="2025", customer_id="moved", customer_city="new")]),
        1,
    )
    before = collect_sorted_rows(
        customers.read_with_status(since=1), "customer_id", "status"
    )
    customers.upsert(make_raw_df(spark, [item(customer_id="young")]), 16)
    assert before == [("moved", "updated"), ("same", "unchanged")]
    assert collect_sorted_rows(
        customers.read_with_status(since=1), "customer_id", "status"
    ) == [*before, ("young", "inserted")]
    assert len(warehouse.partitions("stable_dim_customer_changes")) == 2


def test_surrogate_keys_are_assigned_only_to_new_ids(spark, warehouse, monkeypatch):
    customers = StableKeyDimension(warehouse, CUSTOMER)
    keyed_ids = []
    assign_keys = stable_dimensions.with_surrogate_key

    def spy_assign_keys(df, *args, **kwargs):
        keyed_ids.extend(collect_sorted_rows(df, "customer_id"))
        return assign_keys(df, *args, **kwargs)

    customers.upsert(make_raw_df(spark, [item(customer_id="old")]), 0)
    monkeypatch.setattr(stable_dimensions, "with_surrogate_key", spy_assign_keys)
    keys_df = customers.upsert(
        make_raw_df(spark, [item(customer_id="old"), item(customer_id="new")]), 1
    )
    assert keyed_ids == [("new",)] and collect_sorted_rows(keys_df) == [
        ("new", 2),
        ("old", 1),
    ]


def test_upsert_scans_batch_once_then_only_new_and_changed_rows(
    spark, warehouse, as_if_large
):
    customers = StableKeyDimension(warehouse, CUSTOMER)
    existing_rows = [item(customer_id=f"c{i}") for i in range(50)]
    customers.upsert(make_raw_df(spark, existing_rows), 0)
    batch_df = materialize(
        make_raw_df(
            spark,
            [
                *existing_rows,
                *existing_rows,
                item(at="2025", customer_id="c7"),
                item(customer_id="new"),
            ],
        )
    )
    with scans_of_writes() as writes:
        keys_df = customers.upsert(batch_df, 1)
    change_detection, key_assignment, final_write = (
        sorted(count for _, count in scans) for scans in writes
    )
    # Key assignment reads the new row twice: once to sample range boundaries and once to range-partition it.
    assert (
        change_detection == [50, 102]
        and key_assignment == [2]
        and final_write == [1, 1]
    )
    assert collect_sorted_rows(keys_df, "customer_key") == [
        (key,) for key in range(1, 52)
    ]


def test_upsert_handles_null_duplicate_and_empty_input(spark, warehouse):
    def upsert(batch_id, *rows):
        batch_df = make_raw_df(
            spark,
            [
                item(at=ts, customer_id=customer_id, customer_city=city)
                for customer_id, ts, city in rows
            ],
        )
        return collect_sorted_rows(customers.upsert(batch_df, batch_id))

    customers = StableKeyDimension(warehouse, CUSTOMER)
    missing_id_rows = [(None, "2025", "x"), ("", "2025", "x")]
    upsert(0, ("a", None, None), ("b", None, None), ("c", "2024", None))
    edge_cases = [
        ("a", None, None),
        ("b", None, "town"),
        ("c", None, "late"),
        (" ", None, None),
        *missing_id_rows,
    ]
    assert upsert(1, *edge_cases, *edge_cases) == [
        (" ", 4),
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert upsert(2) == upsert(3, *missing_id_rows) == []
    written_df = warehouse.read("stable_dim_customer_changes").where("changed_in > 0")
    assert collect_sorted_rows(
        written_df, "customer_key", "customer_id", "customer_city"
    ) == [(2, "b", "town"), (4, " ", None)]


def test_backfill_preserves_earlier_partitions_and_drops_empty_ones(spark, warehouse):
    def make_extract(revenue, *days):
        return make_raw_df(spark, [item(at=day, item_revenue=revenue) for day in days])

    load_monthly_sales(
        warehouse, make_extract(1.0, "2023-03-31", "2023-04-01", "2023-05-01", "junk")
    )
    march_files = read_month_partition_files(warehouse, 202303)
    for _ in range(2):
        load_monthly_sales(
            warehouse,
            make_extract(2.0, "2023-03-31", "2023-04-01", "2023-06-01", "junk"),
            202304,
        )
        assert collect_sorted_rows(compute_monthly_totals(warehouse)) == [
            (None, 1, 1),
            (202303, 1, 1),
            (202304, 1, 2),
            (202306, 1, 2),
        ]
    assert (
        march_files
        and read_month_partition_files(warehouse, 202303) == march_files
        and not read_month_partition_files(warehouse, 202305)
    )
    load_monthly_sales(warehouse, make_extract(3.0), 202304)
    assert collect_sorted_rows(compute_monthly_totals(warehouse), "month_key") == [
        (None,),
        (202303,),
    ]


def test_merge_replaces_whole_orders_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    star = MergedStar(warehouse)
    initial_rows = [
        item("kept", "2024-01-05"),
        item("moved", "2024-02-05"),
        item("spoilt", "junk"),
        item("", "2024-03-05"),
    ]
    star.load(make_raw_df(spark, initial_rows))
    january_files = read_month_partition_files(warehouse, 202401)
    feed = [
        make_message(1, "2025-01-01", "moved", "2024-02-05"),
        *[make_message(2, "2025-01-02", "moved", "2024-03-06", customer_id="a")] * 2,
        make_message(3, "2025-01-02", "moved", "2024-03-06", customer_id="a"),
        make_message(4, "2025-01-02", "spoilt", seller_id=""),
        make_message(5, "2025-01-02", ""),
        make_message(6, "2025-01-02", None),
    ]
    stale_feed = [
        make_message(7, "2025-01-01", "moved"),
        make_message(8, "2025-01-01", "spoilt"),
    ]
    expected = [
        ("", 20240305, 1, "c1"),
        ("kept", 20240105, 1, "c1"),
        *[("moved", 20240306, 2, "a")] * 2,
    ]
    for batch_id, messages in [(1, feed), (1, feed), (2, feed), (3, stale_feed)]:
        star.merge(make_feed_df(spark, messages), batch_id)
        fact_df = select_from_star(
            star.read(), ["order_id", "date_key", "customer_key", "customer_id"]
        )
        assert collect_sorted_rows(fact_df) == expected
    assert (
        january_files and read_month_partition_files(warehouse, 202401) == january_files
    )
    assert collect_sorted_rows(star.quarantine.read(), "feed_id") == [(5,), (6,)]
    assert (20240306,) in collect_sorted_rows(star.read()["dim_date"], "date_key")


def test_merge_scans_messages_once_to_find_latest_versions(
    spark, warehouse, as_if_large
):
    star = MergedStar(warehouse)
    star.load(make_raw_df(spark, [item("o1"), item("o2")]))
    feed = [
        make_message(feed_id, f"2025-01-0{feed_id}", f"o{feed_id % 3}")
        for feed_id in range(1, 10)
    ]
    with scans_of_writes() as writes:
        star.merge(make_feed_df(spark, feed), 1)
    (version_scans,) = (
        scans for scans in writes if "merged_orders_changes" in dict(scans)
    )
    assert sum(
        count for table, count in version_scans if table != "merged_orders_changes"
    ) == len(feed)


def test_merge_does_not_execute_joins_for_hot_key_sampling(
    spark, warehouse, as_if_large, monkeypatch
):
    star = MergedStar(warehouse)
    sampled_plans = []
    hot_keys = joins.hot_keys

    def spy_hot_keys(df, keys):
        sampled_plans.append(get_physical_plan(df))
        return hot_keys(df, keys)

    star.load(make_raw_df(spark, [item("o1")]))
    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    star.merge(
        make_feed_df(
            spark, [make_message(feed_id, "2025-01-01", "o1") for feed_id in range(30)]
        ),
        1,
    )
    assert sampled_plans and not any("Join" in plan for plan in sampled_plans)
    assert (
        collect_sorted_rows(star.read()["fact_sales"], "order_id", "seller_key")
        == [("o1", 1)] * 30
    )


def test_merge_indexes_undated_invalid_and_null_timestamp_versions_and_handles_empty_feed(
    spark, warehouse
):
    star = MergedStar(warehouse)
    sent_at = datetime(2025, 1, 1)
    star.load(
        make_raw_df(
            spark,
            [item("spoilt"), item("untimed"), item("kept"), item("kept"), item(None)],
        )
    )
    feed = [
        *[make_message(1, "2025-01-01", "split", "junk")] * 2,
        make_message(2, "2025-01-01", "split", "2024-03-06"),
        make_message(3, "2025-01-01", "split", "2024-04-06", product_id=None),
        make_message(4, "2025-01-01", "split", "2024-05-06") | {"sent_at": None},
        make_message(5, "2025-01-01", "spoilt", None),
        make_message(6, "2025-01-01", "untimed") | {"sent_at": None},
    ]
    for batch_id, messages in enumerate([feed, []], 1):
        star.merge(make_feed_df(spark, messages), batch_id)
        facts = collect_sorted_rows(star.read()["fact_sales"], "order_id", "date_key")
        assert facts == [
            ("kept", 20240101),
            ("kept", 20240101),
            ("split", None),
            ("split", 20240306),
        ]
        assert collect_sorted_rows(warehouse.read("merged_orders")) == [
            ("kept", None, [202401]),
            ("split", sent_at, [0, 202403]),
            ("spoilt", sent_at, None),
            ("untimed", None, None),
        ]


def test_merge_rejects_reused_batch_id_with_different_rows(spark, warehouse):
    star = MergedStar(warehouse)
    raw_df = make_raw_df(spark, [item(customer_id="m")])
    feed_df = make_feed_df(
        spark, [make_message(1, "2025-01-01", "o2", customer_id="c2")]
    )
    star.load(raw_df)
    star.merge(feed_df, 2)
    files_before = read_stored_files(warehouse.location)
    with pytest.raises(BatchConflictError, match="other rows"):
        star.merge(
            make_feed_df(
                spark, [make_message(2, "2025-01-01", "o3", customer_id="c3")]
            ),
            2,
        )
    with pytest.raises(BatchConflictError, match="other rows"):
        star.load(
            make_raw_df(spark, [item(customer_id="m"), item("o2", customer_id="a")])
        )
    with pytest.raises(BatchConflictError, match="after batch 2"):
        star.merge(feed_df, 1)
    star.load(raw_df)
    star.merge(feed_df, 2)
    assert read_stored_files(warehouse.location) == files_before


def test_merge_reads_only_partitions_with_deletes_and_recovers_on_retry(
    spark, warehouse
):
    star = MergedStar(warehouse)
    order_dates = {
        "untouched": "2024-01-05",
        "joined": "2024-02-05",
        "kept": "2024-03-05",
        "also": "2024-04-05",
    }
    multi_month_order = [item("split", "2024-03-06"), item("split", "2024-04-06")]
    star.load(
        make_raw_df(
            spark,
            [*(item(*entry) for entry in order_dates.items()), *multi_month_order],
        )
    )
    pruned_files = {
        **read_month_partition_files(warehouse, 202401),
        **read_month_partition_files(warehouse, 202402),
    }
    for path in pruned_files:
        path.write_bytes(b"corrupted on purpose: reading this would fail")

    feed_df = make_feed_df(
        spark, [make_message(1, "2025-01-01", "split", "2024-02-06")]
    )
    with crash_after(order_merge, "write_months"):
        star.merge(feed_df, 1)
    with crash_after(Warehouse, "drop_partition"):
        star.merge(feed_df, 1)
    with pytest.raises(BatchConflictError, match="didn't finish"):
        star.merge(feed_df, 2)
    MergedStar(warehouse).merge(feed_df, 1)

    for path, content in pruned_files.items():
        path.write_bytes(content)
    expected = [
        (order_id, int(day.replace("-", ""))) for order_id, day in order_dates.items()
    ]
    assert collect_sorted_rows(
        star.read()["fact_sales"], "order_id", "date_key"
    ) == sorted([*expected, ("split", 20240206)])


@pytest.mark.parametrize(
    "payment, revenues, expected",
    [
        (1.0, [1.0, 1.0, 1.0], [34, 33, 33]),
        (0.05, [None, -2.0, 0.0], [2, 2, 1]),
        (0.1, [1.0, 2.0, -1.0], [3, 7, 0]),
        (9e12, [9e12, 18e12, 0.0], [3 * 10**14, 6 * 10**14, 0]),
        (-1.0, [1.0, 1.0, 1.0], []),
    ],
)
def test_payments_are_allocated_to_the_cent(spark, payment, revenues, expected):
    rows = [
        item(seller_id=seller, item_revenue=amount, total_payment_value=payment)
        for seller, amount in zip("abc", revenues)
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(allocate_payments(make_raw_df(spark, rows)))
    ] == expected
