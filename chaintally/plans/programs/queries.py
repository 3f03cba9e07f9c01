"""Entry points that run the program analyses on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.programs import (
    COIN_AIRDROP,
    only,
    compute_participation,
    payouts,
)
from chaintally.plans.programs import (
    discovery,
    inference,
    participants,
    payout_stats,
    treasury,
)
from chaintally.sources.inputs import Inputs


def program_txs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tx that pays a program address, with the output that determines its role."""
    inputs = Inputs.in_folder(spark, data_dir)
    return treasury.build_program_tx_index(
        inputs.ledger, inputs.watchlist, inputs.rules
    )


def program_treasury_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program's daily coin inflow, outflow and closing balance."""
    inputs = Inputs.in_folder(spark, data_dir)
    return treasury.compute_daily_flows(inputs.ledger, inputs.watchlist)


def reward_totals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each program's payouts and recipient wallets by month, by year and overall."""
    inputs = Inputs.in_folder(spark, data_dir)
    return payout_stats.totals_by_period(
        payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    )


def top_reward_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's 20 highest-earning wallets and their share of its payouts."""
    inputs = Inputs.in_folder(spark, data_dir)
    payouts_df = payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    return payout_stats.find_top_earners(payouts_df, inputs.watchlist)


def reward_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long wallets hold payout outputs before spending them."""
    inputs = Inputs.in_folder(spark, data_dir)
    payouts_df = payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    return payout_stats.compute_holding_times(inputs.ledger, inputs.wallets, payouts_df)


def missed_airdrops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month ranges in which a recurring recipient received no coin airdrop."""
    inputs = Inputs.in_folder(spark, data_dir)
    payouts_df = payouts(
        inputs.ledger, inputs.wallets, only(inputs.watchlist, COIN_AIRDROP)
    )
    return payout_stats.find_payout_gaps(payouts_df)


def program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared wallets per program pair, and how many joined each program first."""
    inputs = Inputs.in_folder(spark, data_dir)
    return participants.overlap(
        compute_participation(inputs.ledger, inputs.wallets, inputs.watchlist)
    )


def reward_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each program's monthly cohorts of new wallets."""
    inputs = Inputs.in_folder(spark, data_dir)
    participation = compute_participation(
        inputs.ledger, inputs.wallets, inputs.watchlist
    )
    return participants.compute_cohort_retention(inputs.ledger, participation)


def program_address_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses missing from the watchlist that behave like reward distributors."""
    inputs = Inputs.in_folder(spark, data_dir)
    return discovery.find_likely_distributors(inputs.ledger, inputs.watchlist)


def program_rule_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each program's addresses, roles, reward token and measure from its txs."""
    inputs = Inputs.in_folder(spark, data_dir)
    proposals = inference.propose_rules(inputs.ledger, inputs.watchlist)
    return inference.compare_with_rules(proposals, inputs.rules)
