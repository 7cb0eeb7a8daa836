"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or folder."""
    fs, hadoop_path = _locate(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    fs, _ = _locate(spark, path)
    return fs.getUri().getScheme() == "file"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when Spark exits."""
    path = _make_unique_folder(spark, parent)
    fs, hadoop_path = _locate(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the ``with`` block exits."""
    path = _make_unique_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _locate(spark, path)
        fs.delete(hadoop_path, True)


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/shelfrank-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
