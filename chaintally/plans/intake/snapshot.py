"""Copy the ledger into a snapshot for downstream jobs."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.amounts import BASE_UNITS_TYPE
from chaintally.operators.flows import with_spender
from chaintally.sources.buckets import write_bucketed
from chaintally.sources.checked import conform_to_schema
from chaintally.sources.database import read_database_table
from chaintally.sources.files import table_path, write_json
from chaintally.sources.ledger import (
    LINKED_OUTPUTS,
    OUTPOINT_COLUMNS,
    METADATA_FILE,
    SnapshotLayout,
    Ledger,
    open_hash_index,
)
from chaintally.sources.schemas import LEDGER_TABLES
from chaintally.sources.tables import SMALL_PAGE_OPTIONS
from chaintally.sources.versions import VersionedFolder
from chaintally.threads import run_concurrently

# Source name that selects the configured database instead of a directory.
DATABASE = "database"

# A row group is the smallest unit that an address lookup can read.
ROW_GROUP_ROWS = 200_000

_AMOUNT_COLUMNS = {
    "tx": "fee",
    "tx_out": "value",
    "ma_tx_out": "quantity",
    "ma_tx_mint": "quantity",
}


def open_source(spark: SparkSession, source: str) -> Ledger:
    """Open the ledger in the configured ``database`` or an export directory, validating schemas."""

    def read_table(table: str) -> DataFrame:
        if source == DATABASE:
            return conform_to_schema(read_database_table(spark, table), table)
        return conform_to_schema(spark.read.parquet(table_path(source, table)), table)

    return Ledger(read_table)


def compute_control_totals(ledger: Ledger) -> DataFrame:
    """Compute each table's row count, the range of its first column and the sum of its amounts."""

    def compute_table_totals(table: str) -> DataFrame:
        df = ledger.table(table)
        return df.selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"min({df.columns[0]}) AS min_id",
            f"max({df.columns[0]}) AS max_id",
            f"CAST(sum({_AMOUNT_COLUMNS.get(table, 'NULL')}) AS {BASE_UNITS_TYPE}) AS amount_total",
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, LEDGER_TABLES))


def _write_table(
    rows: DataFrame, root: str, table: str, layout: SnapshotLayout
) -> None:
    """Write Parquet with small pages and a per-row-group Bloom filter on any ``address`` column."""
    options = dict(SMALL_PAGE_OPTIONS)
    if "address" in rows.columns:
        options |= {
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            "parquet.bloom.filter.enabled#address": True,
            "parquet.bloom.filter.expected.ndv#address": ROW_GROUP_ROWS,
        }
    path = table_path(root, table)
    bucket_key = OUTPOINT_COLUMNS.get(table)
    if layout.buckets and bucket_key:
        write_bucketed(rows, path, bucket_key, layout.buckets, options)
    else:
        rows.write.options(**options).parquet(path)


def write_snapshot(
    ledger: Ledger, folder: str, layout: SnapshotLayout = SnapshotLayout(), **metadata
) -> Ledger:
    """Write a ledger and extra ``metadata`` as the latest snapshot in ``folder``, and read it back.

    It replaces the previous snapshot only after all tables have been written.
    """
    tables = {table: ledger.table(table) for table in LEDGER_TABLES}
    spark = ledger.txs.sparkSession
    with VersionedFolder(spark, folder).commit("snapshot", full=True) as version:
        root = version.path
        write_tasks = (
            partial(_write_table, df, root, name, layout) for name, df in tables.items()
        )
        run_concurrently(spark, *write_tasks)
        write_json(
            spark, f"{root}/{METADATA_FILE}", {"layout": asdict(layout), **metadata}
        )
        snapshot = Ledger.read(spark, root)
        if layout.link_spends:
            _write_table(
                with_spender(snapshot, snapshot.outputs), root, LINKED_OUTPUTS, layout
            )
        if layout.index_hashes:
            open_hash_index(spark, root).write(
                snapshot.txs.select("hash", "tx_id"), spread_by="tx_id"
            )
    return Ledger.read(spark, root)


def load_ledger(
    spark: SparkSession,
    source: str,
    snapshot: str,
    link_spends: bool = False,
    buckets: int | None = None,
    index_hashes: bool = False,
) -> DataFrame:
    """Copy all seven tables into the snapshot directory and return the snapshot's control totals.

    The previous snapshot is replaced only after all tables have been written. With
    ``link_spends``, most downstream jobs skip joining all outputs to all inputs, and with
    ``buckets`` that join needs no shuffle. With ``index_hashes``, the hashes of a short history are
    looked up without scanning the tx table.
    """
    layout = SnapshotLayout(link_spends, buckets, index_hashes)
    return compute_control_totals(
        write_snapshot(open_source(spark, source), snapshot, layout)
    )
