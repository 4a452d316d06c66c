"""Helpers for paths, directory listings and marker files on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from hearthline.errors import MissingInputError


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError` unless `path` exists."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")


def list_directory(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory, skipping those that Spark treats as hidden."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a UTF-8 file without any byte-order mark, or an empty string if the file is empty."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(filesystem.open(hadoop_path), "UTF-8")
    )
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON marker file to `path`, overwriting any existing file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Return the value written by `write_marker`, or None if the marker is missing or partially written."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
