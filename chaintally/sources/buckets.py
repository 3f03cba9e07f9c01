"""Parquet directories bucketed and sorted by a join key, so joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog. Each directory is registered as an external table just
long enough to write or open it, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources import files


def _location(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against its warehouse."""
    return "{}://{}{}".format(*files.resolve_path(spark, path))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"chaintally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    num_buckets: int,
    options: Mapping[str, object],
) -> None:
    """Write one sorted file per bucket to a new directory."""
    writer = (
        df.repartition(num_buckets, *key_columns)
        .write.bucketBy(num_buckets, *key_columns)
        .sortBy(*key_columns)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=_location(df.sparkSession, path), **options
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    key_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of :func:`write_bucketed`. The key columns and bucket count must match."""
    columns_sql = ", ".join(key_columns)
    location = _location(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({columns_sql}) "
            f"SORTED BY ({columns_sql}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
