"""Identify reward program transactions.

A tx belongs to a program when it has an output to one of the program's addresses. A payout
usually qualifies through the treasury's change output, so who funded a tx is not checked here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.flows import spends, get_wallet_txs_for_txs
from chaintally.operators.increments import ColumnBounds
from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.ranges import is_worth_pruning
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import written

# Programs with a dedicated report.
COIN_AIRDROP = "coin_airdrop"
STAKING = "staking"
TOKEN_AIRDROP = "token_airdrop"


def only(df: DataFrame, *programs: str) -> DataFrame:
    """Filter rows to the given programs."""
    return df.filter(F.col("program").isin(*programs))


def get_rule(rules: DataFrame, program: str, role: str) -> DataFrame:
    """Return the rule for a program and role, if there is one."""
    return only(rules, program).filter(F.col("role") == role)


def get_program_addresses(watchlist: DataFrame) -> DataFrame:
    """Return ``program, address`` pairs, deduplicated across roles."""
    return broadcast_config_table(watchlist.select("program", "address").distinct())


def flag_listed(
    df: DataFrame, watchlist: DataFrame, column: str = "address"
) -> DataFrame:
    """Add ``listed``: whether the address in ``column`` is on the watchlist."""
    addresses = watchlist.selectExpr(
        f"address AS {column}", "true AS listed"
    ).distinct()
    return df.join(broadcast_config_table(addresses), column, "left").fillna(
        {"listed": False}
    )


def watched_outputs(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return outputs to watchlist addresses, once per matching ``program`` and ``role``."""
    return ledger.outputs.join(broadcast_config_table(watchlist), "address")


def get_program_outputs(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return outputs to watchlist addresses, once per ``program``."""
    return ledger.outputs.join(get_program_addresses(watchlist), "address")


def program_tx_ids(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return ``tx_id, program`` for every program that a tx belongs to."""
    return watched_outputs(ledger, watchlist).select("tx_id", "program").distinct()


def flag_program_txs(df: DataFrame, ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Add ``in_program``: whether the row's tx belongs to any program."""
    program_txs = watched_outputs(ledger, watchlist).select("tx_id").distinct()
    program_txs = program_txs.withColumn("in_program", F.lit(True))
    return df.join(program_txs, "tx_id", "left").fillna({"in_program": False})


def _materialize_txs_in_range(ledger: Ledger, txs: DataFrame) -> DataFrame:
    """Materialize txs, pruned to a large ledger's id range. A batch only spends from the rest."""
    if is_worth_pruning(ledger.txs):
        txs = txs.filter(ColumnBounds.of(ledger.txs, "tx_id").covers("tx_id"))
    return written(txs)


def compute_participation(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the timestamped coin flow per wallet, program and program tx involving the wallet."""
    return get_wallet_txs_for_txs(
        ledger,
        wallets,
        _materialize_txs_in_range(ledger, program_tx_ids(ledger, watchlist)),
    )


def compute_program_activity(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Like :func:`compute_participation`, but with txs deduplicated across programs."""
    program_txs = watched_outputs(ledger, watchlist).select("tx_id").distinct()
    return get_wallet_txs_for_txs(
        ledger, wallets, _materialize_txs_in_range(ledger, program_txs)
    )


def payouts(ledger: Ledger, wallets: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return ``wallet, program, tx_id, txid, block_id, tx_time, amount`` for net coin inflows."""
    inflows = compute_participation(ledger, wallets, watchlist).filter("net > 0")
    return inflows.selectExpr(
        "wallet", "program", "tx_id", "txid", "block_id", "tx_time", "net AS amount"
    )


def get_distributed_outputs(
    ledger: Ledger, watchlist: DataFrame, program: str
) -> DataFrame:
    """Return outputs paid to external addresses in txs funded solely by the program.

    The funding check ignores inputs whose source output is missing from the ledger.
    """
    outputs = flag_listed(ledger.outputs, only(watchlist, program))
    self_funded_txs = (
        spends(ledger, outputs)
        .groupBy("tx_id")
        .agg(F.expr("bool_and(listed) AS funded_alone"))
        .filter("funded_alone")
    )
    return (
        outputs.filter("NOT listed")
        .join(self_funded_txs, "tx_id", "left_semi")
        .drop("listed")
    )
