"""Utilities for paths and small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node. It is not URL-encoded."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match ``pattern``, or an empty list if the directory is missing."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_folder_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the total size in bytes of each directory under ``folder`` that matches ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    matched_paths = [
        status.getPath() for status in file_system.globStatus(hadoop_path) or ()
    ]
    return {
        path.toString(): file_system.getContentSummary(path).getLength()
        for path in matched_paths
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, hadoop_source = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_source, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, stripping any byte order mark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
