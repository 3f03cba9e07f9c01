"""Approximate queries over a data directory. Any output is written to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.programs import payouts
from chaintally.plans.sketches import busy, month_index, quantiles, reach
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def approx_program_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each program's distinct recipient address count per month, per year and overall."""
    return reach.save_reach(
        Inputs.in_folder(spark, data_dir), new_scratch_path(spark, "reach")
    )


def approx_reward_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payout amount quantiles per program and year."""
    inputs = Inputs.in_folder(spark, data_dir)
    return quantiles.compute_yearly_quantiles(
        payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    )


def approx_busy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses with at least 0.2% of all outputs, using bounded memory."""
    return busy.find_frequent_addresses(Inputs.in_folder(spark, data_dir).ledger)


def address_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that may contain an output to each wallet, using a Bloom filter index."""
    inputs = Inputs.in_folder(spark, data_dir)
    return month_index.index_and_probe(inputs, new_scratch_path(spark, "month-index"))
