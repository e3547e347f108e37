"""Filesystem helpers that use the Hadoop FileSystem API to support any cluster storage."""

import os
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_zero_byte_files(spark: SparkSession, path: str) -> list[str]:
    """List the zero-byte data files at or directly under `path`, which Spark does not scan."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    empty_files = [
        s.getPath()
        for s in fs.listStatus(hadoop_path)
        if s.getLen() == 0 and s.isFile()
    ]
    return [
        file.toString()
        for file in empty_files
        if not file.getName().startswith(("_", "."))
    ]


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/tillscope-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, resolving `..` and local symlinks."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    if urlsplit(qualified_path.toString()).scheme == "file":
        return "file:" + os.path.realpath(qualified_path.toUri().getPath()).rstrip("/")
    return qualified_path.toString().rstrip("/")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
