import pytest

from starloom.cli import main
from starloom.plans.checks import EmptyTableError
from starloom.sources.landing import land_rows
from tests.support import (
    make_feed_df,
    item,
    make_message,
    make_raw_df,
    collect_sorted_rows,
    read_stored_files,
)


@pytest.fixture
def run(warehouse, capsys):
    def run_cli(*args):
        main(
            [*args, "--database", warehouse.database, "--location", warehouse.location]
        )
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_warehouse_lifecycle_from_initial_load_to_reset(spark, run, tmp_path):
    land_rows(
        make_raw_df(spark, [item(), item(product_id="p2"), item(order_id=None)]),
        str(tmp_path),
    )
    assert "fact_sales" in run("create")
    assert run("nightly", "--source", str(tmp_path))[-1] == "fact_sales\t2"
    assert run("declare-raw") == ["raw_orders\t3"]
    assert "raw_orders" in run("reset")
    with pytest.raises(EmptyTableError):
        run("verify")
    assert run("refresh") == run("verify")


def test_raw_folder_is_loaded_in_place(spark, run, warehouse, tmp_path):
    raw_dir = tmp_path / "raw"
    source_file = tmp_path / "late.csv"
    land_rows(
        make_raw_df(spark, [item(), item(product_id="p2"), item(order_id=None)]),
        str(raw_dir),
    )
    files_before = read_stored_files(raw_dir)
    in_place_output = run("nightly", "--raw-folder", str(raw_dir))
    assert read_stored_files(raw_dir) == files_before and all(
        path.suffix == ".orc" for path in read_stored_files(warehouse.location)
    )
    assert in_place_output == run("nightly", "--source", str(raw_dir))

    source_file.write_text("header\no9,2024-01-01,u,c,p,,,s\n")
    assert (
        run("nightly", "--source", str(source_file), "--raw-folder", str(raw_dir))[-1]
        == "fact_sales\t3"
    )
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    assert read_stored_files(raw_dir) == {
        **files_before,
        raw_dir / "late.csv": source_file.read_bytes(),
    }


def test_loads_from_parquet_input(spark, run, warehouse, tmp_path):
    make_raw_df(spark, [item()]).write.mode("append").parquet(str(tmp_path))
    assert run("refresh", "--raw", str(tmp_path))[-1] == "fact_sales\t1"
    assert run("publish", "--raw", str(tmp_path)) == ["published release 1"]
    run("stream", "star", "--inbox", str(tmp_path))
    assert (
        warehouse.read("live_fact_sales").count()
        == warehouse.read("live_dim_seller").count()
        == 1
    )


def test_incremental_loads(spark, run, warehouse, tmp_path):
    raw_path = str(tmp_path / "raw")
    feed_path = str(tmp_path / "feed")
    make_raw_df(
        spark, [item(price=1.0), item("o2", "2024-02-01", price=2.0)]
    ).write.parquet(raw_path)
    make_feed_df(spark, [make_message(1, "2025-01-01", price=3.0)]).write.parquet(
        feed_path
    )
    run("backfill", "--raw", raw_path, "--from-month", "202402")
    assert warehouse.partitions("sales_by_month") == [{"month_key": 202402}]
    run("merge", "--raw", raw_path)
    run("merge", "--feed", "1", feed_path)
    assert collect_sorted_rows(
        warehouse.read("merged_fact_sales"), "order_id", "price"
    ) == [("o1", 3.0), ("o2", 2.0)]


def test_query_command_writes_result(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "weekday_hour_demand",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168
