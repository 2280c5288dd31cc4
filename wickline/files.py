"""Helpers for folders and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"
# Matches names that do not start with "part-", "_" or ".".
_NON_SPARK_FILES_GLOB = "{[^_.p]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def ensure_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if the folder contains non-Spark files, to avoid overwriting a mistyped path."""
    if glob_exists(spark, f"{folder}/{_NON_SPARK_FILES_GLOB}"):
        raise FileExistsError(f"{folder} holds other files and will not be replaced")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to the folder. Spark's _SUCCESS marker can be disabled, so it is not relied on."""
    write_text(spark, f"{folder}/{COMPLETION_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETION_MARKER}")


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise FileExistsError if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging folder under `parent`. It is deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
