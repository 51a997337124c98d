"""File and directory operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, first: str, second: str) -> None:
    """Raise ``ValueError`` if the paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (f"{qualified(spark, path).rstrip('/')}/" for path in (first, second)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"{first} and {second} must not hold each other")


def list_names(spark: SparkSession, dir_path: str) -> list[str]:
    """Return the sorted names of a directory's visible entries, or an empty list if it does not exist.

    Like Spark's readers, this ignores names that start with ``_`` or ``.``.
    """
    fs, hadoop_path = resolve(spark, dir_path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, dir_path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, dir_path)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, file_path: str, text: str = "") -> None:
    """Create a small text file, and fail if it exists already."""
    fs, hadoop_path = resolve(spark, file_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_file(spark: SparkSession, file_path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve(spark, file_path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
