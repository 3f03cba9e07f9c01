"""Build wallet histories from a full scan of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.flows import wallet_outputs, wallet_txs
from chaintally.operators.increments import prune_ledger_for_wallets
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.csv_files import save_report
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint

HISTORY_SELECT_EXPRS = ["wallet", "txid AS tx_hash", "block_id", "tx_time AS timestamp"]


def build_received_history(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return one row per output paid to a wallet.

    A tx that pays a wallet twice appears twice. Spend-only txs are excluded.
    """
    ledger = prune_ledger_for_wallets(ledger, wallets)
    return ledger.with_time(wallet_outputs(ledger, wallets)).selectExpr(
        *HISTORY_SELECT_EXPRS
    )


def complete_history(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return one row per wallet and tx involving it, with the ``direction``: in, out or both."""
    direction = (
        "CASE WHEN NOT spends THEN 'in' WHEN NOT receives THEN 'out' ELSE 'both' END"
    )
    return wallet_txs(ledger, wallets).selectExpr(
        *HISTORY_SELECT_EXPRS, f"{direction} AS direction"
    )


def number_newest_first(history: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its wallet's history, starting at 1 for the newest."""
    with_age = history.selectExpr("*", "TIMESTAMP_NTZ'1970-01-01' - timestamp AS age")
    ranked = with_running_aggregates(
        with_age, ["wallet"], ["age", "tx_hash"], sums={"position": F.lit(1)}
    )
    return ranked.select(*history.columns, "position")


def save_history(inputs: Inputs) -> DataFrame:
    """Scan the ledger and overwrite the history folder with the result."""
    history = checkpoint(build_received_history(inputs.ledger, inputs.required_wallets))
    inputs.history_folder.replace(history)
    return history


def save_complete_history(inputs: Inputs, output: str) -> DataFrame:
    """Write the history as CSV with one row per wallet and tx, including spend-only txs."""
    history = complete_history(inputs.ledger, inputs.required_wallets)
    return save_report(
        history, output, "complete_history", ["wallet", F.desc("timestamp"), "tx_hash"]
    )
