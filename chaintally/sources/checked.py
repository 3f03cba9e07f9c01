"""Read inputs with schema validation, since Spark silently reads missing columns as nulls."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructType

from chaintally.errors import InputError
from chaintally.sources import files
from chaintally.sources.schemas import TABLES

_INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the actual type matches the expected type or safely widens to it."""
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale == expected.scale and actual.precision <= expected.precision
    type_names = actual.simpleString(), expected.simpleString()
    if all(name in _INTEGER_TYPES for name in type_names):
        return _INTEGER_TYPES.index(type_names[0]) <= _INTEGER_TYPES.index(
            type_names[1]
        )
    return actual == expected


def _validate_schema(schema: StructType, table: str) -> None:
    for field in StructType.fromDDL(TABLES[table]):
        if field.name not in schema.names:
            raise InputError(f"{table} has no column {field.name}")
        actual_type = schema[field.name].dataType
        if not _is_compatible_type(actual_type, field.dataType):
            raise InputError(
                f"{table}.{field.name} is {actual_type.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the table's declared schema, raising on missing or incompatible columns."""
    _validate_schema(df.schema, table)
    return df.to(StructType.fromDDL(TABLES[table]))


def _footer_matches_schema(spark: SparkSession, path: str, table: str) -> bool:
    """Check a local file's Parquet footer for the exact declared types, without a Spark job."""
    scheme, _, local_path = files.resolve_path(spark, path)
    try:
        actual = pq.read_schema(local_path) if scheme == "file" else []
    except (pa.ArrowException, OSError):
        return False
    expected = to_arrow_schema(StructType.fromDDL(TABLES[table]))
    return {(f.name, f.type) for f in expected} <= {(f.name, f.type) for f in actual}


@lru_cache(maxsize=256)
def _validate_file_schema(
    spark: SparkSession, path: str, table: str, stamp: tuple[int, int]
) -> None:
    if not _footer_matches_schema(spark, path, table):
        _validate_schema(spark.read.parquet(path).schema, table)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table with the same validation as :func:`conform_to_schema`.

    A single file is revalidated only when its size or modification time changes.
    """
    stamp = files.get_size_and_mtime(spark, path)
    if stamp is None:
        return conform_to_schema(spark.read.parquet(path), table)
    _validate_file_schema(spark, path, table, stamp)
    return spark.read.schema(TABLES[table]).parquet(path)
