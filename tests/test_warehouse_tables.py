import shutil
from io import BytesIO

import pytest
from pyarrow.orc import ORCFile

from starloom.sources import batch_tables
from starloom.sources.batch_tables import AppendTable, BatchConflictError, UpsertTable
from starloom.sources.warehouse import Warehouse
from tests.support import (
    crash_after,
    make_df,
    collect_sorted_rows,
    find_shuffled_scans,
    read_stored_files,
)


def test_overwrite_writes_snappy_orc_and_removes_old_data(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(5))
    assert collect_sorted_rows(
        warehouse.overwrite("numbers", warehouse.read("numbers").where("id > 2"))
    ) == [(3,), (4,)]
    orc_files = [
        ORCFile(BytesIO(data))
        for data in read_stored_files(warehouse.location).values()
    ]
    assert {file.compression for file in orc_files} == {"SNAPPY"} and sum(
        file.nrows for file in orc_files
    ) == 2
    assert warehouse.table_names() == ["numbers"]


def test_failed_overwrite_preserves_rows_and_allows_next_overwrite(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        warehouse.overwrite(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('bad row')) AS id"),
        )
    assert warehouse.read("numbers").count() == 2
    assert warehouse.overwrite("numbers", spark.range(3)).count() == 3


def test_swap_without_staging_table_raises_and_preserves_target(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(2))
    with pytest.raises(LookupError):
        warehouse.swap_in("numbers")
    assert warehouse.read("numbers").count() == 2


@pytest.mark.parametrize("renames_before_crash", [1, 2])
def test_interrupted_swap_preserves_data_and_completes_on_retry(
    spark, warehouse, renames_before_crash
):
    warehouse.overwrite("numbers", spark.range(2))
    warehouse.stage("numbers", spark.range(3))
    with crash_after(Warehouse, "_rename", renames_before_crash):
        warehouse.swap_in("numbers")
    assert sorted(
        warehouse.read(table).count() for table in warehouse.table_names()
    ) == [2, 3]
    warehouse.swap_in("numbers")
    assert (
        warehouse.table_names() == ["numbers"]
        and warehouse.read("numbers").count() == 3
    )


def test_new_catalog_discovers_existing_tables_at_location(spark, tmp_path):
    original = Warehouse.open(spark, "first_application", str(tmp_path / "first"))
    original.overwrite("plain", spark.range(2))
    original.stage("plain", spark.range(9))
    AppendTable(original, "batched", "id bigint").append(spark.range(3), 4)
    (tmp_path / "first" / "notes").mkdir()
    shutil.copytree(tmp_path / "first", tmp_path / "it's second")

    clone = Warehouse.open(spark, "second_application", str(tmp_path / "it's second"))
    assert clone.read("plain").count() == 2 and clone.partitions("batched") == [
        {"batch_id": 4}
    ]
    assert clone.overwrite("plain", spark.range(1)).count() == 1
    AppendTable(clone, "batched", "id bigint").append(spark.range(1), 5)
    assert clone.read("batched").count() == 4 and clone.table_names() == [
        "batched",
        "plain",
    ]
    assert all("second/plain/" in path for path in clone.read("plain").inputFiles())


def test_open_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse.open(spark, "a`b", str(tmp_path))


def test_open_rejects_mismatched_database_location(spark, warehouse, tmp_path):
    assert (
        Warehouse.open(spark, warehouse.database, f"{warehouse.location}/") == warehouse
    )
    with pytest.raises(ValueError, match="not at"):
        Warehouse.open(spark, warehouse.database, str(tmp_path))


def test_append_is_idempotent_and_rejects_conflicting_batches(spark, warehouse):
    table = AppendTable(warehouse, "log", "id bigint")
    for batch_id, size in [(0, 2), (1, 1), (1, 1)]:
        table.append(spark.range(size), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 0), (0, 1), (1, 0)]
    assert table.read(before=1).count() == 2
    with pytest.raises(BatchConflictError, match="later batches"):
        AppendTable(warehouse, "log", "id bigint").append(spark.range(2), 0)
    with pytest.raises(BatchConflictError, match="other rows"):
        table.append(spark.range(1, 2), 1)


def test_append_does_not_list_previous_batches(spark, warehouse, monkeypatch):
    table = AppendTable(warehouse, "log", "id bigint")
    table.append(spark.range(1), 0)
    monkeypatch.delattr(AppendTable, "batches")
    table.append(spark.range(1), 1)
    assert table.read().count() == 2


def test_key_lookup_shuffles_only_requested_keys(spark, warehouse, as_if_large):
    table = UpsertTable(warehouse, "state", "id bigint, part int", ["id", "part"])
    for batch_id in range(2):
        table.upsert(spark.range(100).selectExpr("id", "1 AS part"), batch_id)
    matched_df = table.read(before=2, matching=spark.range(98, 103))
    assert find_shuffled_scans(matched_df) == [] and collect_sorted_rows(
        matched_df
    ) == [(98, 1), (99, 1)]
    assert find_shuffled_scans(table.changes().groupBy("part").count()) == [
        "state_changes"
    ]


def test_compaction_and_replays_preserve_upserts_and_deletes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGE_FAN_IN", 2)
    table = UpsertTable(warehouse, "state", "key int, value int", ["key"])
    expected = {}
    for batch_id in range(9):
        rows_before = sorted(expected.items())
        changes = [
            (batch_id * 2 % 5, None, True),
            (batch_id % 4, batch_id, None),
            (10 + batch_id, 0, False),
        ]
        expected.pop(changes[0][0], None)
        expected |= {key: value for key, value, _ in changes[1:]}
        for _ in range(2):
            table.upsert(
                make_df(spark, changes, "key int, value int, deleted boolean"), batch_id
            )
        assert collect_sorted_rows(table.read(before=batch_id)) == rows_before
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.read("state"))
        == sorted(expected.items())
    )
    assert collect_sorted_rows(
        table.read(matching=make_df(spark, [(12,), (99,)], "key int"))
    ) == [(12, 0)]
    assert len(warehouse.partitions("state_changes")) == 2
    with pytest.raises(BatchConflictError, match="no history"):
        table.read(before=3)
