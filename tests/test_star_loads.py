import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr

from starloom.plans.checks import (
    EmptyTableError,
    row_counts,
    verification_report,
    verify_star,
)
from starloom.plans.drill import (
    InjectedRefreshError,
    FailingWarehouse,
    simulate_restart,
)
from starloom.plans.nightly import run_nightly_load
from starloom.plans.refresh import (
    ensure_star,
    load_tables,
    read_star,
    rebuild_star,
    reset_star,
)
from starloom.plans.releases import StarReleases
from starloom.quality.integrity import compare_with_extract
from starloom.schemas import STAR_TABLES
from starloom.sources.delimited import HEADER
from starloom.sources.landing import land_rows
from starloom.sources.warehouse import Warehouse
from tests.support import (
    crash_after,
    item,
    make_raw_df,
    collect_sorted_rows,
    read_stored_files,
)

EDGE_CASES = [
    item(
        order,
        ts,
        customer_id=customer,
        product_id=product,
        seller_id=seller,
        customer_city=city,
        price=float(price),
    )
    for order, ts, customer, product, seller, city, price in [
        ("o1", "2017-01-01 10:00:00", "9", "p1", "s1", "old", 10),
        ("o2", "2018-12-31 09:00:00", "9", "p1", "s1", "new", 20),
        ("o2", "2018-12-31 09:00:00", "9", "p1", "s1", "new", 20),
        ("o3", "2016-02-29 00:00:00", "10", "p2", "s1", "b", 30),
        ("o4", "2016-02-29 00:00:00", "10", "p2", "s1", "a", 40),
        ("o5", "", "9", "p1", "s1", "blank", 50),
        ("o6", None, "11", "p1", "s1", "nullts", 60),
        (None, "2017-06-15 12:00:00", "12", "p3", "s2", "noorder", 70),
        ("", "2017-01-01 23:59:59", "9", "p1", "s1", "x", 80),
        ("o7", "not-a-date", "13", "p1", "s1", "junk", 90),
        ("o8", "2017-06-15 00:00:00", "13", "p1", "s1", "valid", 100),
        ("o9", "2017-01-01 00:00:00", "", "p4", "s1", "nocust", 110),
        ("o10", "2017-01-01 00:00:00", "9", None, "s1", "y", 120),
        ("o11", "2017-01-01 00:00:00", "9", "p1", "", "z", 130),
    ]
]
EDGE_CASE_ROW_COUNTS = {
    "dim_date": 5,
    "dim_customer": 5,
    "dim_product": 4,
    "dim_seller": 2,
    "fact_sales": 9,
}
# Add a customer whose ID sorts first, shifting every other customer's surrogate key.
KEY_SHIFT_ROWS = [*EDGE_CASES, item(customer_id="0")]


def contents(warehouse):
    return {
        table: collect_sorted_rows(df) for table, df in read_star(warehouse).items()
    }


def count_mismatched_sales(warehouse, raw_df):
    return compare_with_extract(read_star(warehouse), raw_df).first().mismatched_sales


@pytest.fixture
def loaded(spark, warehouse):
    rebuild_star(warehouse, make_raw_df(spark, EDGE_CASES))
    return warehouse


def test_rebuild_star_handles_edge_cases(loaded):
    star = read_star(loaded)
    assert {table: df.schema for table, df in star.items()} == STAR_TABLES
    assert dict(row_counts(loaded).collect()) == EDGE_CASE_ROW_COUNTS
    expected_customers = [
        (1, "10", "a"),
        (2, "11", "nullts"),
        (3, "12", "noorder"),
        (4, "13", "junk"),
        (5, "9", "new"),
    ]
    assert (
        collect_sorted_rows(
            star["dim_customer"], "customer_key", "customer_id", "customer_city"
        )
        == expected_customers
    )
    assert collect_sorted_rows(star["dim_date"])[:2] == [
        (None,) * 9,
        (20160229, "2016-02-29", 2016, 1, 2, "February", 29, 2, 9),
    ]
    fact_rows = collect_sorted_rows(
        star["fact_sales"], "date_key", "customer_key", "price"
    )
    assert (
        fact_rows[:3] == [(None, 4, 90), (None, 5, 50), (20160229, 1, 30)]
        and sum(row[2] for row in fact_rows) == 440
    )


def test_ensure_preserves_rows_and_reset_clears_only_star_tables(spark, loaded):
    loaded.drop_table("dim_date")
    files_before = read_stored_files(loaded.location)
    ensure_star(loaded)
    ensure_star(loaded)
    assert dict(row_counts(loaded).collect()) == EDGE_CASE_ROW_COUNTS | {"dim_date": 0}
    assert read_stored_files(loaded.location) == files_before

    loaded.overwrite("other", spark.range(1))
    reset_star(loaded)
    assert dict(row_counts(loaded).collect()) == dict.fromkeys(STAR_TABLES, 0)
    assert {path.parent.name for path in read_stored_files(loaded.location)} == {
        "other"
    }


def test_verification_stops_at_first_empty_table(spark, warehouse):
    rebuild_star(warehouse, make_raw_df(spark, [item(at="junk", product_id=None)]))
    with pytest.raises(EmptyTableError, match="dim_product"):
        verify_star(warehouse)
    expected = [("dim_date", "OK"), ("dim_customer", "OK"), ("dim_product", "FAIL")]
    assert verification_report(warehouse).collect() == expected


def test_only_star_tables_can_be_loaded(spark, warehouse):
    with pytest.raises(ValueError, match="dim_town"):
        load_tables(warehouse, make_raw_df(spark, []), ["dim_town"])


def test_fact_build_failure_leaves_star_tables_unchanged(spark, loaded):
    contents_before = contents(loaded)
    raw_df = make_raw_df(spark, KEY_SHIFT_ROWS).repartition(2)
    with pytest.raises(Exception, match="bad price"):
        rebuild_star(
            loaded,
            raw_df.withColumn(
                "price", expr("if(price < 99, price, raise_error('bad price'))")
            ),
        )
    assert contents(loaded) == contents_before


def test_retry_recovers_from_partial_refresh(spark, loaded):
    raw_df = make_raw_df(spark, KEY_SHIFT_ROWS)
    baseline = Warehouse.scratch(spark)
    with pytest.raises(InjectedRefreshError):
        rebuild_star(
            FailingWarehouse(spark, loaded.database, loaded.location, "dim_customer"),
            raw_df,
        )
    assert count_mismatched_sales(loaded, make_raw_df(spark, EDGE_CASES)) > 0
    for warehouse in (loaded, baseline):
        rebuild_star(warehouse, raw_df)
    assert contents(loaded) == contents(baseline) and loaded.table_names() == sorted(
        STAR_TABLES
    )


@pytest.mark.parametrize("rows", [KEY_SHIFT_ROWS, []], ids=["odd rows", "no rows"])
def test_restart_stages_each_table_once_and_matches_uninterrupted_refresh(
    spark, loaded, monkeypatch, caplog, rows
):
    raw_df = make_raw_df(spark, rows)
    baseline = Warehouse.scratch(spark)
    staged_tables = []
    original_stage = Warehouse.stage

    def record_and_stage(warehouse, table, df):
        staged_tables.append(table)
        return original_stage(warehouse, table, df)

    rebuild_star(baseline, raw_df)
    monkeypatch.setattr(Warehouse, "stage", record_and_stage)
    simulate_restart(loaded, raw_df, stop_after="dim_customer")
    assert "stopped after replacing dim_customer" in caplog.text
    assert contents(loaded) == contents(baseline) and loaded.table_names() == sorted(
        STAR_TABLES
    )
    assert sorted(staged_tables) == sorted(STAR_TABLES)


@pytest.mark.parametrize(
    "step, calls",
    [("create_table", 5), ("mark_staged", 2), ("_rename", 3), ("_rename", 4)],
)
def test_retry_with_same_load_id_recovers_from_crash(spark, loaded, step, calls):
    raw_df = make_raw_df(spark, KEY_SHIFT_ROWS)
    with crash_after(Warehouse, step, calls):
        rebuild_star(loaded, raw_df, "tonight")
    counts = dict(rebuild_star(loaded, raw_df, "tonight").collect())
    assert counts == EDGE_CASE_ROW_COUNTS | {
        "dim_date": 6,
        "dim_customer": 6,
        "fact_sales": 10,
    }
    assert count_mismatched_sales(
        loaded, raw_df
    ) == 0 and loaded.table_names() == sorted(STAR_TABLES)


def test_retry_rebuilds_after_intervening_load(spark, loaded):
    raw_df = make_raw_df(spark, KEY_SHIFT_ROWS)
    with crash_after(Warehouse, "swap_in", 2):
        rebuild_star(loaded, raw_df, "tonight")
    load_tables(loaded, make_raw_df(spark, EDGE_CASES), ["dim_customer"])
    rebuild_star(loaded, raw_df, "tonight")
    assert count_mismatched_sales(loaded, raw_df) == 0
    assert (
        dict(rebuild_star(loaded, make_raw_df(spark, EDGE_CASES), "tomorrow").collect())
        == EDGE_CASE_ROW_COUNTS
    )


def test_nightly_load_is_idempotent_and_rejects_empty_extract(spark, loaded, tmp_path):
    source = str(tmp_path / "delivery")
    location = str(tmp_path / "warehouse")
    land_rows(make_raw_df(spark, EDGE_CASES), source)
    for _ in range(2):
        assert (
            run_nightly_load(spark, source, "nightly", location) == EDGE_CASE_ROW_COUNTS
        )
        assert contents(Warehouse.open(spark, "nightly", location)) == contents(loaded)

    (tmp_path / "empty.csv").write_text(f"{HEADER}\n")
    with pytest.raises(EmptyTableError, match="raw_orders"):
        run_nightly_load(spark, str(tmp_path / "empty.csv"), "nightly", location)
    assert contents(Warehouse.open(spark, "nightly", location)) == contents(loaded)


def test_all_null_row_passes_raw_check_and_fails_star_check(spark, warehouse, tmp_path):
    (tmp_path / "nulls.csv").write_text(f"{HEADER}\n\\N\n")
    with pytest.raises(EmptyTableError, match="dim_date"):
        run_nightly_load(spark, str(tmp_path), warehouse.database, warehouse.location)


def test_readers_see_consistent_releases_and_failed_load_is_not_published(
    spark, warehouse
):
    releases = StarReleases(spark, warehouse.database, warehouse.location)
    extracts = {
        1: make_raw_df(spark, EDGE_CASES),
        3: make_raw_df(spark, KEY_SHIFT_ROWS),
    }
    with pytest.raises(LookupError):
        releases.open()
    releases.publish(extracts[1])
    _, first_release = releases.open()
    stop_event = threading.Event()

    def poll_releases():
        observations = set()
        while True:
            is_last_read = stop_event.is_set()
            release_number, release = releases.open()
            observations.add(
                (
                    release_number,
                    count_mismatched_sales(release, extracts[release_number]),
                )
            )
            if is_last_read:
                return observations

    with ThreadPoolExecutor() as pool:
        reader_future = pool.submit(poll_releases)
        try:
            with pytest.raises(EmptyTableError):
                releases.publish(make_raw_df(spark, [item(order_id=None)]))
            releases.publish(extracts[3])
        finally:
            stop_event.set()
    assert reader_future.result() == {(1, 0), (3, 0)}
    assert count_mismatched_sales(first_release, extracts[1]) == 0
