"""Incremental backfills of the maintained tables, from a directory of tables to scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans.maintenance.payout_tables import merge_totals, upsert_payouts
from chaintally.plans.maintenance.unspent import merge_unspent_outputs
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path

NEW_YEAR = datetime(2024, 1, 1)


def reward_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payout table from a load up to 2024 and an overlapping load from December 2023."""
    inputs = Inputs.in_folder(spark, data_dir)
    table = new_scratch_path(spark, "payouts")
    upsert_payouts(inputs, table, 1, until=NEW_YEAR)
    return upsert_payouts(inputs, table, 2, since=datetime(2023, 12, 1))


def reward_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three consecutive loads into yearly reward totals per wallet and program."""
    inputs = Inputs.in_folder(spark, data_dir)
    table = new_scratch_path(spark, "totals")
    first_cutoff = datetime(2023, 9, 20)
    second_cutoff = datetime(2024, 6, 10)
    merge_totals(inputs, table, until=first_cutoff)
    merge_totals(inputs, table, since=first_cutoff, until=second_cutoff)
    return merge_totals(inputs, table, since=second_cutoff)


def unspent_outputs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets' UTXOs after loading txs before 2024, later txs, and undated rows."""
    inputs = Inputs.in_folder(spark, data_dir)
    table = new_scratch_path(spark, "unspent")
    merge_unspent_outputs(inputs, table, 1, until=NEW_YEAR)
    merge_unspent_outputs(inputs, table, 2, since=NEW_YEAR)
    return merge_unspent_outputs(inputs, table, 3, undated=True)
