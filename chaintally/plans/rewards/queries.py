"""Entry points that run reward jobs on a directory of input tables, writing to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.programs import COIN_AIRDROP, STAKING, TOKEN_AIRDROP
from chaintally.plans.history.saved import create_working_copy
from chaintally.plans.rewards import classic, exact, routine, rules
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def coin_airdrop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coin airdrops in each wallet's saved history, with date, time and amount."""
    inputs = Inputs.in_folder(spark, data_dir)
    return classic.write_classic_report(
        inputs, new_scratch_path(spark, "reports"), COIN_AIRDROP
    ).rows


def staking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the token claims, coin claims and votes in each wallet's saved history."""
    inputs = Inputs.in_folder(spark, data_dir)
    return classic.write_classic_report(
        inputs, new_scratch_path(spark, "reports"), STAKING
    ).rows


def token_airdrop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net coin and net tokens for the token airdrop txs in each wallet's saved history."""
    inputs = Inputs.in_folder(spark, data_dir)
    return classic.write_classic_report(
        inputs, new_scratch_path(spark, "reports"), TOKEN_AIRDROP
    ).rows


def staking_report_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staking report for accounting, with net reward token amounts and all votes."""
    inputs = Inputs.in_folder(spark, data_dir)
    return exact.write_exact_report(inputs, new_scratch_path(spark, "reports"), STAKING)


def token_airdrop_report_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the token airdrop report for accounting, with differences from the classic report."""
    inputs = Inputs.in_folder(spark, data_dir)
    return exact.write_exact_report(
        inputs, new_scratch_path(spark, "reports"), TOKEN_AIRDROP
    )


def reward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report classic measures for all wallets and all programs in the rules table."""
    inputs = Inputs.in_folder(spark, data_dir)
    return rules.write_reward_ledger(inputs, new_scratch_path(spark, "reports"))


def reward_ledger_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact net coin and net reward token for all wallets and configured programs."""
    inputs = Inputs.in_folder(spark, data_dir)
    return rules.write_reward_ledger(
        inputs, new_scratch_path(spark, "reports"), exact=True
    )


def reward_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find program txs that are missing, spurious, mislabelled or misvalued in classic measures."""
    inputs = Inputs.in_folder(spark, data_dir)
    rules.get_validated_programs(inputs.rules)
    tables = (inputs.ledger, inputs.wallets, inputs.watchlist, inputs.rules)
    return rules.reconcile(rules.classic_ledger(*tables), rules.exact_ledger(*tables))


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the histories, rebuild the classic reports, and list their txs."""
    inputs = create_working_copy(Inputs.in_folder(spark, data_dir))
    return routine.refresh_and_report(inputs, new_scratch_path(spark, "reports"))


def reward_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control counts for the classic reports per wallet and program."""
    inputs = Inputs.in_folder(spark, data_dir)
    return classic.run_counts(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.history
    )
