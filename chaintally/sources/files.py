"""Utilities for any file system the cluster can access (HDFS, object stores, local disks)."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve a path to its scheme, authority and absolute path using the session configuration."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def uri_to_path(uri: str) -> str:
    """Return the percent-decoded path component of a URI."""
    return unquote(urlsplit(uri).path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. File system errors propagate."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or None for a directory or missing path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def walk(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """Yield the URI and size of every file matching a glob, recursing into matched directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    stack = list(fs.globStatus(hadoop_path) or [])
    while stack:
        status = stack.pop()
        if status.isDirectory():
            stack += fs.listStatus(status.getPath())
        else:
            yield status.getPath().toUri().toString(), status.getLen()


def read_bytes(spark: SparkSession, uri: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path.replace("%", "%25")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Serialize a value to a small JSON file, failing if the file already exists."""
    write_text(spark, path, json.dumps(value))


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


class TemporaryFolder:
    """A directory that is deleted on application exit. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)


def table_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``folder``."""
    return f"{folder}/{table}.parquet"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS r")
        .select("r.*")
        .limit(0)
    )
