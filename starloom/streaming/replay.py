"""Replay stored data through a streaming job, for backfills or to test restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.types import StructType

from starloom.runtime import files
from starloom.runtime.scratch import new_folder
from starloom.streaming.job import StreamJob

# By default, a file source ignores files a week older than the newest, and moving a file preserves its mtime.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream rows from Parquet files arriving under ``folder``, regardless of file age."""
    return (
        spark.readStream.schema(schema).options(**_FILE_SOURCE_OPTIONS).parquet(folder)
    )


def text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files arriving under ``folder``, regardless of file age."""
    return spark.readStream.options(**_FILE_SOURCE_OPTIONS).text(folder)


def replay_rows(job: StreamJob, df: DataFrame, deliveries: int = 2) -> DataFrame:
    """Replay ``df`` in randomly split deliveries and return the job's result. The job stops after each delivery."""

    def write_files(folder: str) -> None:
        df.withColumn("delivery", floor(rand(0) * deliveries)).write.partitionBy(
            "delivery"
        ).parquet(folder)

    return replay_files(
        job,
        write_files,
        lambda input_dir: read_parquet_stream(df.sparkSession, input_dir, df.schema),
        deliveries,
    )


def replay_files(
    job: StreamJob,
    write_files: Callable[[str], None],
    read_stream: Callable[[str], DataFrame],
    deliveries: int = 2,
) -> DataFrame:
    """Stage files with ``write_files``, then move them in round-robin deliveries to the directory ``read_stream`` reads.

    The job restarts from its checkpoint for each delivery. Files are moved so that it never sees a partial write.
    """
    spark = job.warehouse.spark
    staging_dir = new_folder(spark, "staged")
    input_dir = new_folder(spark, "inbox")
    write_files(staging_dir)
    files.make_folder(spark, input_dir)
    entries = files.list_names(spark, staging_dir)
    for delivery_index in range(deliveries):
        for entry in entries[delivery_index::deliveries]:
            files.move(spark, f"{staging_dir}/{entry}", f"{input_dir}/{entry}")
        job.catch_up(read_stream(input_dir))
    return job.read()
