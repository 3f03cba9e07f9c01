"""Test helpers for comparing results, reading output files and injecting commit failures."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from chaintally import specs
from chaintally.sources import files
from chaintally.sources.schemas import TABLES

STATEMENTS = specs.statements()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB on the tables in `data_dir` and return (column names, rows)."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = files.table_path(data_dir, table).replace("'", "''")
            connection.sql(f"CREATE VIEW {table} AS FROM '{path}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, specs.prepend_shared_ctes(query))[1]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that the columns and rows of `df` match the DuckDB result and return the row count.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert collect_sorted(df) == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(expected)
    ]
    return len(expected)


def run_with_plan_metric(
    df: DataFrame, node_pattern: str, metric: str
) -> tuple[int, int]:
    """Return the row count and the sum of `metric` over plan nodes matching `node_pattern`."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        row_count = len(df.collect())
    metric_total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if re.fullmatch(node_pattern, node.nodeName()):
            metric_total += node.metrics().apply(metric).value()
    return row_count, metric_total


def count_result_and_scanned_rows(df: DataFrame) -> tuple[int, int]:
    return run_with_plan_metric(df, "Scan parquet.*", "numOutputRows")


def count_result_and_shuffled_rows(df: DataFrame) -> tuple[int, int]:
    return run_with_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def read_csv_rows(folder: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read all CSV files in a folder and return their shared header and rows in file order."""
    headers, rows = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), rows


def contents(folder: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@contextmanager
def stopping_at_commit(number: int = 1) -> Iterator[None]:
    """Inject a failure at the nth commit and assert that the block raises it.

    The failure occurs after the data is written but before the commit marker is created.
    """
    create_marker = files.create_marker
    marker_paths = []

    def create_marker_or_fail(spark: SparkSession, path: str) -> None:
        marker_paths.append(path)
        if len(marker_paths) == number:
            raise RuntimeError("stopped on purpose")
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_marker", create_marker_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
