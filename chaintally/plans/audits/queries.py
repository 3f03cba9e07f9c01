"""Audit queries over a directory of tables. All writes go to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.programs import payouts
from chaintally.plans.audits import airdrops, ledger_checks, payout_checks
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine referential integrity and ordering checks on the ledger snapshot."""
    inputs = Inputs.in_folder(spark, data_dir)
    return ledger_checks.audit_integrity(inputs, new_scratch_path(spark, "audit"))


def unbalanced_txs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return txs whose inputs do not equal outputs plus fee."""
    return ledger_checks.find_unbalanced_txs(Inputs.in_folder(spark, data_dir).ledger)


def token_supply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each token's minted supply with the quantity held in unspent outputs."""
    return ledger_checks.reconcile_token_supply(
        Inputs.in_folder(spark, data_dir).ledger
    )


def airdrop_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the coin airdrop was distributed on the 15th of every month."""
    inputs = Inputs.in_folder(spark, data_dir)
    return airdrops.check_schedule(inputs.ledger, inputs.watchlist)


def holder_airdrop_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the qualifying collection's holders at each airdrop's start with its recipients."""
    inputs = Inputs.in_folder(spark, data_dir)
    return airdrops.check_eligibility(inputs.ledger, inputs.watchlist, inputs.rules)


def vote_before_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staking token claim to the wallet's last prior governance vote."""
    inputs = Inputs.in_folder(spark, data_dir)
    return payout_checks.match_claims_to_votes(
        inputs.ledger, inputs.wallets, inputs.watchlist
    )


def reward_funding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reported payout by funding source."""
    inputs = Inputs.in_folder(spark, data_dir)
    reported_payouts = payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    return payout_checks.check_funding(
        inputs.ledger, inputs.watchlist, reported_payouts
    )


def unusual_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payouts over ten times, or under a tenth of, the median for the wallet and program."""
    inputs = Inputs.in_folder(spark, data_dir)
    return payout_checks.find_outliers(
        payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    )


def reward_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of ten payouts per program and month for manual review."""
    inputs = Inputs.in_folder(spark, data_dir)
    return payout_checks.draw_audit_sample(
        payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    )
