"""Copy source files into a landing directory byte for byte, preserving their names.

Spark's writers generate their own file names, so the tasks stream the bytes through PyArrow file systems. The task
functions are nested so that they are pickled by value and executors do not need this package installed.
"""

import hashlib
import re
import shutil
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import files
from starloom.runtime.session import get_shuffle_partitions
from starloom.sources.delimited import get_source_file_name

# Files are written under this prefix, which readers skip, and renamed only once the copy is complete.
_TEMP_FILE_PREFIX = ".in-transit-"
_FILE_NAME_PATTERN = re.compile(r"(?!\.\.?\Z)[^/\0]+")
_CHUNK_BYTES = 8 << 20


def land_files(spark: SparkSession, source: str, landing_dir: str) -> None:
    """Copy a source file, or all files under a directory, into ``landing_dir``, creating it if needed.

    Each file replaces any landed file of the same name in a single move. Other landed files and the source files
    are left in place. Duplicate or invalid names are rejected before anything is copied. A failed copy also raises.
    """
    files.require_disjoint_paths(spark, source, landing_dir)
    (src_fs, src_root), (dest_fs, dest_root) = _open(spark, source), _open(
        spark, landing_dir
    )
    paths = (
        [src_root]
        if src_fs.get_file_info(src_root).is_file
        else _list_visible_files(src_fs, src_root)
    )
    names = [get_source_file_name(path) for path in paths]
    if invalid_names := [
        name
        for name, count in Counter(names).items()
        if count > 1 or not _FILE_NAME_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"the delivery can't be landed under the name {invalid_names[0]!r}"
        )
    files.make_folder(spark, landing_dir)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, name in zip(*batch.to_pydict().values()):
                temp_path = f"{dest_root}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
                with src_fs.open_input_stream(
                    path, None
                ) as reader, dest_fs.open_output_stream(temp_path, None) as writer:
                    shutil.copyfileobj(reader, writer, _CHUNK_BYTES)
                dest_fs.move(temp_path, f"{dest_root}/{name}")
            yield batch

    files_df = _create_repartitioned_df(spark, path=paths, name=names)
    files_df.mapInArrow(copy_files, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ``file_name``, ``size_bytes`` and ``sha256`` of each file in a landing directory."""
    fs, root = _open(spark, landing_dir)
    all_names = (
        entry.base_name
        for entry in fs.get_file_info(FileSelector(root))
        if entry.is_file
    )
    names = [name for name in all_names if not name.startswith(_TEMP_FILE_PREFIX)]

    def checksum_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            size, checksum = 0, hashlib.sha256()
            with fs.open_input_stream(f"{root}/{name}", None) as reader:
                while chunk := reader.read(_CHUNK_BYTES):
                    size += len(chunk)
                    checksum.update(chunk)
            yield pa.record_batch(
                {
                    "file_name": [name],
                    "size_bytes": [size],
                    "sha256": [checksum.hexdigest()],
                }
            )

    return _create_repartitioned_df(spark, name=names).mapInArrow(
        checksum_files, "file_name string, size_bytes bigint, sha256 string"
    )


def _list_visible_files(fs: FileSystem, root: str) -> list[str]:
    """List files recursively. Like Spark's readers, this skips names that start with ``_`` or ``.``."""
    all_paths = (
        entry.path
        for entry in fs.get_file_info(FileSelector(root, recursive=True))
        if entry.is_file
    )
    return [
        path for path in all_paths if not re.search("/[_.]", path.removeprefix(root))
    ]


def _create_repartitioned_df(spark: SparkSession, **columns: list[str]) -> DataFrame:
    table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )
    return spark.createDataFrame(table).repartition(
        max(1, min(len(table), get_shuffle_partitions(spark)))
    )


def _open(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    fs, hadoop_path = files.resolve(spark, path)
    return FileSystem.from_uri(
        fs.makeQualified(hadoop_path).toUri().toASCIIString().replace("s3a:", "s3:", 1)
    )
