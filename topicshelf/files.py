"""File and path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield paths matching a glob in descending name order, fetching each lazily from the JVM."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    for file_status in reversed(file_system.globStatus(hadoop_path) or []):
        yield file_status.getPath().toString()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``OSError`` if the target exists or the rename fails."""
    file_system, source_path = resolve_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"{source} cannot be moved to {target}")


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return the last modification time of a file or folder in UTC."""
    file_system, hadoop_path = resolve_path(spark, path)
    millis = file_system.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(millis / 1000, timezone.utc)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document as a single JSON line, creating parent folders as needed."""
    line = json.dumps(document, ensure_ascii=False) + "\n"
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(line.encode())
    finally:
        stream.close()
