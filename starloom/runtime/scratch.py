"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet rather than cached, so they survive the loss of any executor, later steps
read only the columns they need, and the optimizer plans joins from their true size.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import files

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return (
        f"{_scope_folder.get() or _get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, computing it once and truncating its lineage.

    The result is bound to ``spark`` if given, otherwise to the session of ``df``. ``compression`` overrides the
    session's Parquet codec.
    """
    spark = spark or df.sparkSession
    scratch_dir = new_folder(spark, "step")
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(scratch_dir, compression=compression)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by a low-cardinality column to enable partition pruning."""
    spark = df.sparkSession
    scratch_dir = new_folder(spark, "step")
    df.write.parquet(scratch_dir, partitionBy=partition_col)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_bucketed(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucketed and sorted so that joins on ``keys`` do not shuffle the result."""
    spark = df.sparkSession
    table_name = f"starloom_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.saveAsTable(table_name, format="parquet", path=new_folder(spark, "step"))
    # Bucketing requires a catalog table. After the drop, the DataFrame keeps the bucket spec and the files remain.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a dedicated directory and delete it on exit.

    DataFrames materialized inside the block must not be used after it exits.
    """
    scope_dir = new_folder(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve(spark, scope_dir)
        fs.delete(hadoop_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="starloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
