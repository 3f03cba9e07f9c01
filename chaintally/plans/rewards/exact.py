"""Staking and token airdrop reports suitable for accounting.

These are built directly from the ledger, so they include txs that only spend from a wallet. Each
output is counted once, and token amounts include only the program's reward token, net of what the
wallet already held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.amounts import to_whole_coins, to_whole_tokens
from chaintally.functions.times import format_date
from chaintally.operators.extracts import extract_for_wallet_txs
from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.programs import STAKING, TOKEN_AIRDROP
from chaintally.plans.rewards import classic
from chaintally.plans.rewards.measures import compute_exact_measures
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger


def _measure_program_txs(
    ledger: Ledger,
    wallets: DataFrame,
    watchlist: DataFrame,
    rules: DataFrame,
    program: str,
) -> DataFrame:
    ledger = extract_for_wallet_txs(ledger, wallets, spending=True)
    matched_txs = classic.match_classic_txs(ledger, watchlist, program)
    token_decimals = broadcast_config_table(rules.select("program", "role", "decimals"))
    return (
        ledger.with_time(compute_exact_measures(ledger, wallets, matched_txs, rules))
        .join(token_decimals, ["program", "role"], "left")
        .withColumn("reward", to_whole_tokens("reward_net", "decimals"))
    )


def exact_staking_rows(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return token claims, coin claims and votes in the classic staking report format."""
    measured = _measure_program_txs(ledger, wallets, watchlist, rules, STAKING)
    return classic.staking_rows(measured, token_amount=F.col("reward"))


def exact_token_airdrop_rows(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return net coin, net reward token, the classic coin amount and whether the label differs."""
    return _measure_program_txs(
        ledger, wallets, watchlist, rules, TOKEN_AIRDROP
    ).select(
        "wallet",
        "txid",
        format_date("tx_time").alias("tx_date"),
        to_whole_coins("net").alias("ada_amount"),
        F.expr("reward AS na_amount"),
        classic.token_airdrop_label("net").alias("tx_type"),
        to_whole_coins("weighted_net").alias("old_ada_amount"),
        F.expr("(net < 0) != (weighted_net < 0) AS label_changed"),
    )


REPORTS = {STAKING: exact_staking_rows, TOKEN_AIRDROP: exact_token_airdrop_rows}


def write_exact_report(inputs: Inputs, output: str, program: str) -> DataFrame:
    """Overwrite one program's exact report at ``<output>/<program>_exact``."""
    if program not in REPORTS:
        raise InputError(
            f"there is an exact report for {' and '.join(REPORTS)}, not for {program}"
        )
    report_df = REPORTS[program](
        inputs.ledger, inputs.required_wallets, inputs.watchlist, inputs.rules
    )
    return classic.save_wallet_report(report_df, output, f"{program}_exact")
