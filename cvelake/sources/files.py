"""Hadoop FileSystem helpers that work with any storage Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def make_dirs(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it recursively on exit."""
    temp_dir = f"{parent}/cvelake-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def read_files(spark: SparkSession, paths: list[str], pattern: str) -> DataFrame:
    """Read the files matching `pattern` into the `data_files` schema, one row per file."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths)
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "cast(modificationTime AS timestamp_ntz) AS modified_at",
        "content AS file_bytes",
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
