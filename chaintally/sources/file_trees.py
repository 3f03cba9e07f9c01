"""Read whole files matching a glob, distributing both listing and reading across executors.

Spark's built-in file source collects the full listing on the driver and skips files that are empty
or whose names start with ``_`` or ``.``. Here each level of the tree is a DataFrame of directories
that tasks list through Arrow file systems. Separate tasks then read the files.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from itertools import takewhile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from chaintally.errors import InputError
from chaintally.operators.joins import get_shuffle_partitions
from chaintally.sources import files
from chaintally.sources.scratch import materialize_with_metric, written

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extracts the decoded file system path from the file URI reported by Spark's readers.
PLAIN_PATH_EXPR = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*:(//[^/]*)?', ''), '+', '%2B'))"

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRIES_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "unmatched": pa.list_(pa.string())}
)
_CONTENTS_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})
_PATHS_PER_TASK = 256
_BATCH_BYTES = 2**22


def _expand_braces(pattern: str) -> list[str]:
    """Expand ``{a,b}`` alternatives in ``pattern`` into an equivalent list of globs."""
    if match := re.search(r"(?<!\\)\{([^{}]*)\}", pattern):
        prefix = pattern[: match.start()]
        suffix = pattern[match.end() :]
        return [
            glob
            for alt in match[1].split(",")
            for glob in _expand_braces(prefix + alt + suffix)
        ]
    return [pattern]


def _split_glob(glob: str) -> tuple[str, list[str]]:
    """Split a glob into its literal path prefix and remaining segments in ``fnmatch`` syntax."""
    segments = re.sub(r"\\(.)", r"[\1]", glob.replace("[^", "[!")).split("/")
    literal_prefix = list(
        takewhile(lambda segment: not re.search(r"[*?\[]", segment), segments)
    )
    return "/".join(literal_prefix), segments[len(literal_prefix) :]


@dataclass(frozen=True)
class _SerializableFileSystem:
    """A serializable handle to the file system at the URI ``root``, for use on executors."""

    root: str

    def _open(self) -> tuple[FileSystem, str]:
        fs, base_path = FileSystem.from_uri(self.root)
        return fs, base_path.rstrip("/")

    def starts(self, pattern: str) -> list[dict]:
        fs, base_path = self._open()
        candidates = (
            (path, fs.get_file_info(f"{base_path}{path or '/'}").type, unmatched)
            for path, unmatched in map(_split_glob, _expand_braces(pattern))
        )
        return [
            {
                "path": path,
                "is_folder": file_type == FileType.Directory,
                "unmatched": unmatched,
            }
            for path, file_type, unmatched in candidates
            if file_type == FileType.Directory
            or file_type == FileType.File
            and not unmatched
        ]

    def children(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = self._open()
        for folder in (row for batch in batches for row in batch.to_pylist()):
            name_pattern, *unmatched = folder["unmatched"] or ["*"]
            matches = [
                (
                    f"{folder['path']}/{entry.base_name}",
                    entry.type == FileType.Directory,
                    unmatched,
                )
                for entry in fs.get_file_info(
                    FileSelector(f"{base_path}{folder['path']}/")
                )
                if fnmatchcase(entry.base_name, name_pattern)
                and (entry.type == FileType.Directory or not unmatched)
            ]
            if matches:
                yield pa.record_batch(list(zip(*matches)), schema=_ENTRIES_SCHEMA)

    def contents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), buffer, buffer_size = self._open(), [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                with fs.open_input_stream(base_path + path, compression=None) as file:
                    content = file.read()
            except (FileNotFoundError, PermissionError):
                content = None
            buffer.append((path, content))
            buffer_size += len(path) + len(content or b"")
            if buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=_CONTENTS_SCHEMA)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=_CONTENTS_SCHEMA)


def _repartition_paths(paths_df: DataFrame, num_paths: int) -> DataFrame:
    return paths_df.repartition(
        min(num_paths // _PATHS_PER_TASK + 1, get_shuffle_partitions(paths_df)), "path"
    )


def _read_with_arrow(
    spark: SparkSession, fs: _SerializableFileSystem, roots: list[dict]
) -> DataFrame:
    level_df = spark.createDataFrame(pa.Table.from_pylist(roots, _ENTRIES_SCHEMA))
    level_dfs = [level_df]
    num_dirs = sum(root["is_folder"] for root in roots)
    num_entries = len(roots)
    while num_dirs:
        children_df = _repartition_paths(
            level_df.filter("is_folder"), num_dirs
        ).mapInArrow(fs.children, level_df.schema)
        level_df, (num_dirs, num_children) = materialize_with_metric(
            written, children_df, "(count_if(is_folder), count(*))"
        )
        level_dfs.append(level_df)
        num_entries += num_children
    paths_df = reduce(DataFrame.union, level_dfs).filter("NOT is_folder").select("path")
    paths_df = _repartition_paths(paths_df, num_entries).distinct()
    return paths_df.mapInArrow(fs.contents, "path string, content binary")


def _read_with_spark(spark: SparkSession, pattern: str) -> DataFrame:
    """Read from a Hadoop-only file system. The driver reads any files Spark skips, one by one."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(pattern)
    )
    listed_paths = {files.uri_to_path(uri) for uri in files_df.inputFiles()}
    skipped_files = [
        (files.uri_to_path(uri), files.read_bytes(spark, uri))
        for uri, size in files.walk(spark, pattern)
        if size == 0 or files.uri_to_path(uri) not in listed_paths
    ]
    contents_df = files_df.filter("length > 0").selectExpr(
        f"{PLAIN_PATH_EXPR} AS path", "content"
    )
    return contents_df.union(spark.createDataFrame(skipped_files, contents_df.schema))


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``path, content`` for every file matching a glob, recursing into matched directories.

    The result is materialized, so each file is read once. The content is null if access is denied
    or the file was deleted after listing. Any other failure raises, as does matching no files.
    """
    scheme, authority, path = files.resolve_path(spark, pattern)
    fs = _SerializableFileSystem(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
    try:
        roots = fs.starts(path)
    except (pa.ArrowException, OSError):
        contents_df = _read_with_spark(spark, pattern)
    else:
        contents_df = _read_with_arrow(spark, fs, roots)
    contents_df, num_files = materialize_with_metric(written, contents_df, "count(*)")
    if not num_files:
        raise InputError(f"there is no file at {pattern}")
    return contents_df
