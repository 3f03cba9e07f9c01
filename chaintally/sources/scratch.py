"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONFIG = "spark.checkpoint.dir"

_temp_folder_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise InputError(
                f"set {CHECKPOINT_DIR_CONFIG} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chaintally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def _create_app_folder(spark: SparkSession, parent: str) -> str:
    return TemporaryFolder(spark, f"{parent}/chaintally-{uuid.uuid4().hex}").path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, retained until the application exits."""
    return f"{_create_app_folder(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table so the optimizer sees its actual size.

    A :func:`checkpoint` inherits the size estimate of its plan. Iterative self-joins must use this
    function instead, because the estimate would be squared on every iteration.
    """
    spark = rows.sparkSession
    temp_folder = TemporaryFolder(spark, new_scratch_path(spark, "step"))
    rows.write.parquet(f"{temp_folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_folder.path}/rows")
    _temp_folder_by_df[materialized_df] = temp_folder
    _scoped_folders.get([]).append(temp_folder)
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Delete a temporary table created by :func:`written`. It must not be read afterwards."""
    _temp_folder_by_df.pop(materialized_df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all tables that this thread created with :func:`written` in the block."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_metric(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, agg_expr: str
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass.

    ``materialize`` is :func:`checkpoint` or :func:`written`. Iterative algorithms use the metric to
    check for convergence without rescanning their state.
    """
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"{agg_expr} AS measured"))
    )
    return materialized_df, observation.get["measured"]
