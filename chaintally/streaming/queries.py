"""Backfill each streaming job to completion from a folder of tables, writing to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path
from chaintally.streaming import balances, histories, prices, rewards
from chaintally.streaming.feeds import replay_table


def history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build wallet histories incrementally as outputs arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    outputs = replay_table(spark, data_dir, "tx_out", order="tx_id")
    return histories.follow_outputs(outputs, inputs, new_scratch_path(spark, "history"))


def late_block_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join three streams and return every wallet output, complete or pending its tx or block."""
    inputs = Inputs.in_folder(spark, data_dir)
    feeds = (
        replay_table(spark, data_dir, table)
        for table in ("tx_out", "tx", "chain_block")
    )
    return histories.follow_separate_feeds(
        *feeds, inputs, new_scratch_path(spark, "history")
    )


def saved_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each wallet's line counts and high-water mark as history lines are uploaded."""
    lines = replay_table(spark, data_dir, "history_lines")
    return histories.follow_uploads(lines, new_scratch_path(spark, "uploads"))


def reward_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and value the reward program txs of tracked wallets as txs arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    txs = replay_table(spark, data_dir, "tx", order="id")
    return rewards.follow_txs(txs, inputs, new_scratch_path(spark, "rewards"))


def program_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outputs paid to each program over sliding one-day windows."""
    inputs = Inputs.in_folder(spark, data_dir)
    outputs = replay_table(spark, data_dir, "tx_out", order="tx_id")
    return rewards.follow_program_activity(
        outputs, inputs, new_scratch_path(spark, "activity")
    )


def wallet_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain wallet balances from a ``tx_out`` stream and a ``tx_in`` stream that runs ahead."""
    inputs = Inputs.in_folder(spark, data_dir)
    outputs = replay_table(spark, data_dir, "tx_out", order="tx_id")
    spends = replay_table(spark, data_dir, "tx_in", order="tx_in_id", batches=2)
    return balances.follow_balances(
        outputs, spends, inputs, new_scratch_path(spark, "balances")
    )


def daily_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices from the quote feed, handling duplicates, corrections and late quotes."""
    return prices.follow_prices(
        replay_table(spark, data_dir, "price_ticks"), new_scratch_path(spark, "prices")
    )
