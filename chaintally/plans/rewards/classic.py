"""The three classic reward reports, which value the txs in each wallet's saved history."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.amounts import label_by_sign, to_whole_coins
from chaintally.functions.times import format_date, format_hour_minute
from chaintally.operators.extracts import extract_for_saved_txs
from chaintally.operators.programs import (
    COIN_AIRDROP,
    STAKING,
    TOKEN_AIRDROP,
    only,
    watched_outputs,
)
from chaintally.operators.ranges import is_worth_pruning
from chaintally.operators.saved_lines import (
    count_invalid_hashes,
    parse_lines,
    get_saved_hashes,
    prefilter_tracked_hashes,
    filter_tracked_lines,
)
from chaintally.plans.rewards.measures import compute_classic_measures_for_txs
from chaintally.sources import files
from chaintally.sources.csv_files import save_report
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import written
from chaintally.threads import run_concurrently

log = logging.getLogger(__name__)

# tx_type values that users' spreadsheets filter on. Derived only from role and amount sign.
TOKEN_CLAIM_LABEL = "INDY rewards withdraw"
COIN_CLAIM_LABEL = "ADA Rewards withdraw"
HOLDER_AIRDROP_LABEL = "Bible NFT holder airdrop"
VOTE_LABEL = "Governance vote"

# Measures each report requires in addition to net coin.
_TOKEN_MEASURES = {
    COIN_AIRDROP: [],
    STAKING: ["largest_token"],
    TOKEN_AIRDROP: ["weighted_net", "token_net"],
}


def match_classic_txs(
    ledger: Ledger, watchlist: DataFrame, *programs: str
) -> DataFrame:
    """Return ``tx_id, program, role`` for txs that match the given classic programs.

    Only staking distinguishes roles: it supports ``token`` and ``coin``, and ``token`` takes
    precedence when a tx pays both. All airdrop addresses are treated as ``coin``.
    """
    has_known_role = f"program != '{STAKING}' OR role IN ('token', 'coin')"
    filtered_watchlist = only(watchlist, *programs).filter(has_known_role)
    is_token = f"bool_or(program = '{STAKING}' AND role = 'token')"
    return (
        watched_outputs(ledger, filtered_watchlist)
        .groupBy("tx_id", "program")
        .agg(F.expr(f"if({is_token}, 'token', 'coin') AS role"))
    )


def measure_saved_txs(
    ledger: Ledger,
    wallets: DataFrame,
    watchlist: DataFrame,
    history: DataFrame,
    *programs: str,
    coin_only: bool = False,
) -> DataFrame:
    """Return one timestamped row of measures per wallet, program and matching saved tx.

    A history may reference a tx that does not involve its wallet. These txs are retained, with
    their measures set to zero.
    """
    saved_txs = get_saved_hashes(filter_tracked_lines(history, wallets))
    ledger = extract_for_saved_txs(ledger, wallets, saved_txs)
    matched_txs = written(match_classic_txs(ledger, watchlist, *programs))
    dated_txs = ledger.with_time(matched_txs)
    if is_worth_pruning(history):
        dated_txs = written(dated_txs)
        saved_txs = prefilter_tracked_hashes(history, wallets, dated_txs)
    saved_txs = saved_txs.join(dated_txs, "txid")
    measure_names = (
        []
        if coin_only
        else [name for program in programs for name in _TOKEN_MEASURES[program]]
    )
    measures = compute_classic_measures_for_txs(
        ledger, wallets, matched_txs.drop("role"), measure_names
    )
    return saved_txs.join(measures, ["wallet", "tx_id", "program"], "left").fillna(0)


def coin_airdrop_rows(measured: DataFrame) -> DataFrame:
    """Return the date, time and amount of txs with a net coin inflow to the wallet."""
    inflows = measured.filter("net > 0")
    return inflows.select(
        "wallet",
        "txid",
        format_date("tx_time").alias("tx_date"),
        format_hour_minute("tx_time").alias("tx_time"),
        to_whole_coins("net").alias("ada_amount"),
    )


def staking_rows(measured: DataFrame, token_amount: Column | None = None) -> DataFrame:
    """Format token claims, coin claims and votes as staking report rows.

    The tx's role determines which amount column is populated; the other is 0. ``token_amount``
    defaults to the largest token quantity received.
    """
    is_token = F.expr("role = 'token'")
    claim_amount = (
        to_whole_coins("largest_token") if token_amount is None else token_amount
    )
    coin_label = label_by_sign("net", F.lit(VOTE_LABEL), F.lit(COIN_CLAIM_LABEL))
    return measured.select(
        "wallet",
        "txid",
        format_date("tx_time").alias("tx_date"),
        F.when(is_token, 0).otherwise(to_whole_coins("net")).alias("ada_amount"),
        F.when(is_token, claim_amount).otherwise(0).alias("indy_amount"),
        F.when(is_token, TOKEN_CLAIM_LABEL).otherwise(coin_label).alias("tx_type"),
    )


def token_airdrop_label(net_coin_col: str) -> Column:
    """Label a token airdrop tx as a vote if its net coin is negative, else as a holder airdrop."""
    return label_by_sign(net_coin_col, F.lit(VOTE_LABEL), F.lit(HOLDER_AIRDROP_LABEL))


def token_airdrop_rows(measured: DataFrame) -> DataFrame:
    """Return weighted net coin and the combined net of all tokens, regardless of sign."""
    return measured.select(
        "wallet",
        "txid",
        format_date("tx_time").alias("tx_date"),
        to_whole_coins("weighted_net").alias("ada_amount"),
        to_whole_coins("token_net").alias("na_amount"),
        token_airdrop_label("weighted_net").alias("tx_type"),
    )


REPORT_FORMATTERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    COIN_AIRDROP: coin_airdrop_rows,
    STAKING: staking_rows,
    TOKEN_AIRDROP: token_airdrop_rows,
}


def save_wallet_report(report_df: DataFrame, output: str, name: str) -> DataFrame:
    """Write a report sorted by wallet, with token claims first, then by date descending."""
    claim_sort_keys = (
        [F.col("tx_type") != TOKEN_CLAIM_LABEL]
        if "tx_type" in report_df.columns
        else []
    )
    return save_report(
        report_df, output, name, ["wallet", *claim_sort_keys, F.desc("tx_date"), "txid"]
    )


@dataclass(frozen=True)
class ReportRun:
    """The rows of a written report and the number of history lines with an invalid hash."""

    rows: DataFrame
    invalid_hashes: int


def write_classic_report(inputs: Inputs, output: str, program: str) -> ReportRun:
    """Build one program's report from the saved histories and overwrite ``<output>/<program>``."""
    history = inputs.history
    wallets = inputs.required_wallets
    if not files.exists(inputs.spark, inputs.history_path):
        raise InputError(
            f"there is no history at {inputs.history_path}; scan or refresh it first"
        )

    def write_report() -> DataFrame:
        measured = measure_saved_txs(
            inputs.ledger, wallets, inputs.watchlist, history, program
        )
        return save_wallet_report(REPORT_FORMATTERS[program](measured), output, program)

    report_df, invalid_count = run_concurrently(
        inputs.spark,
        write_report,
        lambda: count_invalid_hashes(filter_tracked_lines(history, wallets)),
    )
    log.info(
        "%s report: skipped %d history lines with an invalid hash",
        program,
        invalid_count,
    )
    return ReportRun(report_df, invalid_count)


def run_counts(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, history: DataFrame
) -> DataFrame:
    """Count lines and hashes read, txs matched and rows reported per wallet and program."""
    read_counts = (
        parse_lines(history)
        .groupBy("wallet")
        .agg(
            F.expr("count_if(line != '') AS lines_read"),
            F.expr("count(hex) AS hashes_read"),
        )
    )
    is_reported = f"program != '{COIN_AIRDROP}' OR net > 0"
    match_counts = (
        measure_saved_txs(
            ledger, wallets, watchlist, history, *REPORT_FORMATTERS, coin_only=True
        )
        .groupBy("wallet", "program")
        .agg(
            F.expr("count(*) AS matched_txs"),
            F.expr("count_if(role = 'token') AS token_rows"),
            F.expr(f"count_if(role = 'coin' AND ({is_reported})) AS coin_rows"),
        )
    )
    return (
        wallets.join(read_counts, "wallet", "left")
        .withColumn("program", F.explode(F.lit(list(REPORT_FORMATTERS))))
        .join(match_counts, ["wallet", "program"], "left")
        .fillna(0)
    )


def count_run(inputs: Inputs) -> DataFrame:
    """Count lines and hashes read, txs matched and rows reported per wallet and classic report."""
    return run_counts(
        inputs.ledger, inputs.required_wallets, inputs.watchlist, inputs.history
    )
