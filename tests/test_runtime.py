from types import SimpleNamespace

import pytest

from starloom.runtime import files
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.retry import with_retries
from starloom.runtime.scratch import materialize, new_folder, scratch_scope


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_new_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_scratch_scope_deletes_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = map_concurrently(
            spark, lambda size: materialize(spark.range(size)).inputFiles()[0], [1, 2]
        )
        assert all(files.exists(spark, path) for path in scoped_paths.values())
    assert not any(files.exists(spark, path) for path in scoped_paths.values())
    assert unscoped_df.count() == 3


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])


def test_with_retries_logs_failures_and_raises_last_error(caplog):
    divisors = iter([0, 4, 0, 0, 1])
    assert with_retries(lambda: 1 / next(divisors)) == 0.25
    assert "attempt 1 of 2 failed" in caplog.text
    with pytest.raises(ZeroDivisionError):
        with_retries(lambda: 1 / next(divisors))
