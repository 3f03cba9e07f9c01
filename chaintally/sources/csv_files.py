"""Read and write spreadsheet-compatible CSV files that round-trip text exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from chaintally.sources import files
from chaintally.sources.scratch import checkpoint, materialize_with_metric

# Multiline CSV is not splittable, so one task reads a whole file. This cap keeps that task small.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# A custom nullValue lets the reader distinguish a quoted empty string from an empty field.
_NULL_SENTINEL = "\0null\0"


def csv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Return a CSV reader that fails fast on a mismatched header or a malformed row."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    reader = spark.read.format("csv").schema(schema)
    return reader.options(**_CSV_OPTIONS, **strict_options, nullValue=_NULL_SENTINEL)


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that adds a header to every file. Empty input still produces a file."""
    return rows.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )


def save_report(
    rows: DataFrame,
    folder: str,
    name: str,
    order: Sequence[Column | str],
    *,
    sliced: bool = False,
) -> DataFrame:
    """Overwrite the CSV report ``<folder>/<name>`` and return its checkpointed rows.

    Rows are sorted by ``order`` when the files are read in filename order. A large wallet spans
    several files. Set ``sliced`` to skip the shuffle if the rows are already range-partitioned in
    that order.
    """
    rows = checkpoint(rows)
    sorted_df = rows.sortWithinPartitions(*order) if sliced else rows.orderBy(*order)
    csv_writer(sorted_df).mode("overwrite").save(f"{folder}/{name}")
    return rows


def save_partitioned_report(
    partitions_df: DataFrame,
    rows: DataFrame,
    folder: str,
    name: str,
    order: Sequence[Column | str],
    *,
    keep_others: bool = False,
) -> DataFrame:
    """Write a report like :func:`save_report`, partitioned by the only column of ``partitions_df``.

    Partition values must be distinct and low-cardinality, such as years or programs. They are
    URL-encoded to form valid directory names. An empty partition gets a header-only file. With
    ``keep_others``, existing partitions not listed in ``partitions_df`` are preserved.
    """
    (partition_col,) = partitions_df.columns
    encoded_col = F.url_encode(F.col(partition_col).cast("string"))
    rows, present_values = materialize_with_metric(
        checkpoint, rows, f"collect_set({partition_col})"
    )
    (
        csv_writer(
            rows.withColumn(partition_col, encoded_col).orderBy(partition_col, *order)
        )
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(partition_col)
        .mode("overwrite")
        .save(f"{folder}/{name}")
    )
    spark = rows.sparkSession
    empty_df = rows.drop(partition_col).limit(0)
    for (value,) in (
        partitions_df.filter(~F.col(partition_col).isin(present_values))
        .select(encoded_col)
        .collect()
    ):
        # Spark additionally escapes '%' and '*' in partition directory names.
        path = f"{folder}/{name}/{partition_col}={value.replace('%', '%25').replace('*', '%2A')}"
        if files.exists(spark, path):
            csv_writer(empty_df).mode("overwrite").save(path)
        else:
            files.write_text(
                spark, f"{path}/part-0.csv", ",".join(empty_df.columns) + "\n"
            )
    return rows
