"""Check that streaming results match batch results regardless of arrival order, micro-batch size or failures."""

import os
import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from starloom.operators.joins import fits_broadcast
from starloom.plans.refresh import load_tables
from starloom.plans.star import build_dimensions
from starloom.runtime.parallel import map_concurrently
from starloom.schemas import DIMENSIONS, MEASURES, ORDER_FEED
from starloom.sources.batch_tables import AppendTable
from starloom.sources.inputs import order_feed, raw_orders
from starloom.sqlspec import get_spec_sql
from starloom.streaming.category_sales import DailyCategorySales
from starloom.streaming.feed_health import FeedHealth
from starloom.streaming.ingest import ExtractIngest
from starloom.streaming.order_totals import OrderTotals
from starloom.streaming.queries import stream_star_load
from starloom.streaming.replay import read_parquet_stream, replay_rows, text_stream
from starloom.streaming.sellers import SellerAddresses
from starloom.streaming.sessions import BuyerSessions
from starloom.streaming.star import StreamingStar
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_feed_df,
    item,
    make_message,
    make_raw_df,
    collect_sorted_rows,
    session_settings,
    find_shuffled_scans,
    run_duckdb_query,
)

SALE_COLUMNS = [
    "order_id",
    "date_key",
    "customer_id",
    "product_id",
    "seller_id",
    *MEASURES,
]
FEED_JOBS = {
    "stream_dim_seller_upsert": SellerAddresses,
    "stream_order_totals": OrderTotals,
    "stream_daily_category_sales": DailyCategorySales,
    "stream_buyer_sessions": BuyerSessions,
    "stream_feed_health": FeedHealth,
}


@pytest.fixture
def unreliable(monkeypatch):
    """Inject a crash after the first write of each (table, batch) and yield a helper that makes a job auto-restart."""
    written_batches = set()
    original_append = AppendTable.append

    def append_and_crash_once(table, df, batch_id):
        original_append(table, df, batch_id)
        if (table.name, batch_id) not in written_batches:
            written_batches.add((table.name, batch_id))
            raise OSError("simulated crash")

    def enable_restarts(job):
        original_catch_up = job.catch_up

        def catch_up_with_retries(stream_df):
            while True:
                try:
                    return original_catch_up(stream_df)
                except StreamingQueryException as error:
                    if "simulated crash" not in str(error):
                        raise

        monkeypatch.setattr(job, "catch_up", catch_up_with_retries)
        return job

    monkeypatch.setattr(AppendTable, "append", append_and_crash_once)
    yield enable_restarts
    assert written_batches


@pytest.fixture
def deliver(spark, tmp_path):
    def process_messages(job, *messages):
        make_feed_df(spark, messages).write.mode("append").parquet(str(tmp_path))
        job.catch_up(read_parquet_stream(spark, str(tmp_path), ORDER_FEED))
        return collect_sorted_rows(job.read())

    return process_messages


@pytest.fixture
def shuffled(monkeypatch):
    """Record the names of tables that are fully shuffled by any write during the test."""
    table_names = set()
    original_init = DataFrameWriter.__init__

    def record_shuffles_and_init(writer, df):
        table_names.update(find_shuffled_scans(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_shuffles_and_init)
    return table_names


def test_feed_jobs_recover_from_crash_after_every_write(
    spark, warehouse, messy_dir, unreliable
):
    def replay_job(name):
        return replay_rows(
            unreliable(FEED_JOBS[name](warehouse)),
            order_feed(spark, messy_dir),
            deliveries=3,
        )

    load_tables(warehouse, raw_orders(spark, messy_dir), ["dim_product"])
    for name, result_df in map_concurrently(spark, replay_job, FEED_JOBS).items():
        assert_matches_sql(result_df, get_spec_sql("streaming", name), messy_dir)


def test_streaming_star_recovers_from_crashes_and_matches_batch_dimensions(
    spark, warehouse, messy_dir, unreliable
):
    raw_df = raw_orders(spark, messy_dir)
    job = unreliable(StreamingStar(warehouse))
    fact_df = replay_rows(job, raw_df, deliveries=3)
    assert_same_rows(
        fact_df.select(SALE_COLUMNS),
        run_duckdb_query(messy_dir, f"SELECT {', '.join(SALE_COLUMNS)} FROM sales"),
    )
    stream_tables = job.tables()
    batch_dims = build_dimensions(raw_df)
    assert_same_rows(stream_tables["dim_date"], batch_dims["dim_date"])
    for dim in DIMENSIONS:
        assert_same_rows(
            stream_tables[dim.table].drop(dim.key), batch_dims[dim.table].drop(dim.key)
        )
        assert_same_rows(
            stream_tables[dim.table].select(dim.key),
            batch_dims[dim.table].select(dim.key),
        )


def test_twenty_micro_batches_with_restarts_match_batch_result(
    spark, warehouse, messy_dir
):
    def replay_job(job_class):
        source_df = (raw_orders if job_class is StreamingStar else order_feed)(
            spark, messy_dir
        )
        return replay_rows(job_class(warehouse), source_df, deliveries=20)

    load_tables(warehouse, raw_orders(spark, messy_dir), ["dim_product"])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        results = map_concurrently(
            spark, replay_job, [StreamingStar, *FEED_JOBS.values()]
        )
    for name, job_class in FEED_JOBS.items():
        assert_matches_sql(
            results[job_class], get_spec_sql("streaming", name), messy_dir
        )
    expected_sales = run_duckdb_query(
        messy_dir, f"SELECT {', '.join(SALE_COLUMNS)} FROM sales"
    )
    assert_same_rows(results[StreamingStar].select(SALE_COLUMNS), expected_sales)


def test_micro_batches_do_not_shuffle_order_buyer_or_dimension_member_history(
    spark, warehouse, as_if_large, shuffled
):
    load_tables(warehouse, make_raw_df(spark, [item()]), ["dim_product"])
    feed_df = make_feed_df(spark, [make_message(i, "2025-01-01") for i in range(20)])
    map_concurrently(
        spark,
        lambda job_class: replay_rows(job_class(warehouse), feed_df),
        [StreamingStar, *FEED_JOBS.values()],
    )
    assert shuffled == {"dim_product", "live_dim_date_changes"}


def test_small_batch_does_not_shuffle_large_product_dimension(
    spark, warehouse, deliver, shuffled
):
    products = [
        item(product_id=f"p{i}", product_category_name=f"category {i**5}")
        for i in range(5_000)
    ]
    load_tables(warehouse, make_raw_df(spark, products), ["dim_product"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not fits_broadcast(
            warehouse.read("dim_product").select("product_id", "product_category_name")
        )
        messages = (
            make_message(i, "2025-01-01", f"o{i}", product_id=f"p{i}", item_revenue=1.0)
            for i in (2, 9_999)
        )
        daily_sales = deliver(DailyCategorySales(warehouse), *messages)
    assert set(daily_sales) == {
        (date(2024, 1, 1), category, 1, 100) for category in ("category 32", None)
    }
    assert "dim_product" not in shuffled


@pytest.mark.parametrize("kind", ["text", "feed"])
def test_month_old_file_is_ingested_exactly_once(spark, warehouse, tmp_path, kind):
    for i, days_old in enumerate([0, 30, 0]):
        batch_dir = tmp_path / str(i)
        if kind == "text":
            batch_dir.mkdir()
            (batch_dir / "items.csv").write_text(f"header\no{i}\n")
        else:
            make_feed_df(spark, [make_message(i, "2025-01-01")]).write.parquet(
                str(batch_dir)
            )
        for path in batch_dir.iterdir():
            os.utime(path, (time.time() - days_old * 86_400,) * 2)
        job = (ExtractIngest if kind == "text" else FeedHealth)(warehouse)
        input_dir = str(tmp_path)
        job.catch_up(
            text_stream(spark, input_dir)
            if kind == "text"
            else read_parquet_stream(spark, input_dir, ORDER_FEED)
        )
    if kind == "text":
        assert collect_sorted_rows(job.read(), "order_id") == [
            ("o0",),
            ("o1",),
            ("o2",),
        ]
    else:
        assert collect_sorted_rows(job.read(), "deliveries", "messages") == [(3, 3)]


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_streamed_facts_resolve_to_original_natural_keys(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = run_duckdb_query(folder, f"SELECT {', '.join(SALE_COLUMNS)} FROM sales")
    assert_same_rows(stream_star_load(spark, folder).select(SALE_COLUMNS), expected)


def test_each_file_is_ingested_once_across_restarts(spark, warehouse, tmp_path):
    for file_name, text in [
        ("a.csv", "header\no1\no1\n"),
        ("b.csv", "header\n"),
        ("c.csv", "o0\n\n"),
    ]:
        (tmp_path / file_name).write_text(text)
        job = ExtractIngest(warehouse)
        job.catch_up(text_stream(spark, str(tmp_path)))
        job.catch_up(text_stream(spark, str(tmp_path)))
    assert collect_sorted_rows(job.read(), "file_name", "order_id") == [
        ("a.csv", "o1"),
        ("a.csv", "o1"),
        ("c.csv", ""),
    ]
    assert all(path.endswith(".snappy.orc") for path in job.read().inputFiles())


def test_late_arriving_purchase_merges_two_sessions(warehouse, deliver):
    def make_purchase(message_id, time_of_day):
        return make_message(
            message_id, "2025-01-09", f"o{message_id}", f"2025-01-01 {time_of_day}"
        )

    job = BuyerSessions(warehouse)
    assert (
        len(
            deliver(
                job,
                make_purchase(1, "10:00:00"),
                make_purchase(2, "11:00:00"),
                make_purchase(3, "11:30:01"),
            )
        )
        == 3
    )
    assert deliver(job, make_purchase(4, "10:30:00")) == [
        ("u1", datetime(2025, 1, 1, 10), datetime(2025, 1, 1, 11), 3),
        ("u1", datetime(2025, 1, 1, 11, 30, 1), datetime(2025, 1, 1, 11, 30, 1), 1),
    ]


def test_update_retracts_sale_from_original_category(spark, warehouse, deliver):
    job = DailyCategorySales(warehouse)
    load_tables(
        warehouse,
        make_raw_df(spark, [item(product_category_name="toys")]),
        ["dim_product"],
    )
    assert deliver(job, make_message(1, "2025-01-01", item_revenue=2.0)) == [
        (date(2024, 1, 1), "toys", 1, 200)
    ]
    load_tables(
        warehouse,
        make_raw_df(spark, [item(product_category_name="games")]),
        ["dim_product"],
    )
    assert deliver(job, make_message(2, "2025-01-02", item_revenue=3.0)) == [
        (date(2024, 1, 1), "games", 1, 300)
    ]
    assert deliver(job, make_message(3, "2025-01-03", seller_id=None)) == []


def test_newer_version_without_sales_supersedes_late_arriving_older_version(
    spark, warehouse, deliver
):
    load_tables(warehouse, make_raw_df(spark, [item()]), ["dim_product"])
    job = DailyCategorySales(warehouse)
    assert deliver(job, make_message(2, "2025-01-02", seller_id=None)) == []
    assert deliver(job, make_message(1, "2025-01-01")) == []
