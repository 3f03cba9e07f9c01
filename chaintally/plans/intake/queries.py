"""Ingestion jobs that run on a directory of tables and write any output to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans.intake import address_files, cut, resolution, snapshot
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger into a snapshot and return the snapshot's control totals."""
    return snapshot.load_ledger(spark, data_dir, new_scratch_path(spark, "snapshot"))


def ledger_consistent_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the blocks that are complete in all tables, and count the stored and deferred rows."""
    return cut.cut_ledger(spark, data_dir, new_scratch_path(spark, "snapshot"))


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a ledger source's schemas and return its control totals, without copying it."""
    return snapshot.compute_control_totals(snapshot.open_source(spark, data_dir))


def wallet_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest users' address files, flagged as unusable, duplicate, not in the ledger or ok."""
    inputs = Inputs.in_folder(spark, data_dir)
    return address_files.take_in_wallets(inputs, new_scratch_path(spark, "wallets"))


def watchlist_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the combined watchlist, flagging entries that never match, lack a rule or overlap."""
    inputs = Inputs.in_folder(spark, data_dir)
    return address_files.take_in_watchlist(inputs, new_scratch_path(spark, "watchlist"))


def resolve_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input with the address, value and token count of the output that it spends."""
    inputs = Inputs.in_folder(spark, data_dir)
    return resolution.save_resolved_inputs(inputs, new_scratch_path(spark, "inputs"))
