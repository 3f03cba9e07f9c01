"""Realised gains using first-in, first-out (FIFO) lot matching.

Each wallet has separate running totals of acquired and disposed base units, both starting at 0.
Every tx covers an interval of one total, and a disposal matches exactly the acquisitions whose
intervals overlap its own. Sweeping the intervals in start order finds each overlap once, so the
cost scales with the number of txs rather than with disposals times acquisitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import to_whole_coins
from chaintally.functions.text import to_lower_hex
from chaintally.operators.flows import compute_wallet_flows
from chaintally.operators.prices import get_coin_prices
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.ledger import Ledger


def _compute_cumulative_intervals(movements: DataFrame) -> DataFrame:
    """Return each tx's interval ``start`` and a ``lot`` struct with the interval end first."""
    cumulative = with_running_aggregates(
        movements,
        ["wallet", "acquires"],
        ["tx_time", "tx_id"],
        sums={"stop": F.col("units")},
    )
    return cumulative.selectExpr(
        "wallet",
        "acquires",
        "stop - units AS start",
        "struct(stop, hash, date(tx_time) AS day, coin_usd) AS lot",
    )


def compute_realized_gains(
    ledger: Ledger, wallets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per matched disposal and acquisition, with cost basis and proceeds.

    If ledger rows are missing, a disposal may precede its acquisition or have no match.
    """
    flows = compute_wallet_flows(ledger, wallets)
    priced_flows = ledger.with_time_in_bulk(
        flows, per_block=get_coin_prices(ledger, prices)
    )
    movements = priced_flows.filter("net != 0").selectExpr(
        "wallet",
        "net > 0 AS acquires",
        "tx_time",
        "tx_id",
        "unhex(txid) AS hash",
        "coin_usd",
        "abs(net) AS units",
    )
    open_lots = with_running_aggregates(
        _compute_cumulative_intervals(movements),
        ["wallet"],
        ["start", "acquires"],
        maxima={
            "bought": F.expr("if(acquires, lot, NULL)"),
            "sold": F.expr("if(acquires, NULL, lot)"),
        },
    )
    matched_lots = (
        open_lots.filter("bought.stop > start AND sold.stop > start")
        .withColumn("units", F.expr("least(bought.stop, sold.stop) - start"))
        .withColumn("coins", to_whole_coins("units").cast("double"))
        .withColumn("disposal_txid", to_lower_hex("sold.hash"))
        .withColumn("acquisition_txid", to_lower_hex("bought.hash"))
    )
    return matched_lots.selectExpr(
        "wallet",
        "disposal_txid",
        "acquisition_txid",
        "sold.day AS disposal_day",
        "units",
        "datediff(sold.day, bought.day) AS held_days",
        "coins * bought.coin_usd AS cost_usd",
        "coins * sold.coin_usd AS proceeds_usd",
    )


def gains_by_year(matched_lots: DataFrame, long_term_days: int = 365) -> DataFrame:
    """Aggregate :func:`compute_realized_gains` by wallet, disposal year and holding ``term``.

    Coin held for more than ``long_term_days`` is long-term. Lots missing either price are excluded
    from the USD totals and reported as ``unpriced_units``.
    """
    is_priced = "cost_usd IS NOT NULL AND proceeds_usd IS NOT NULL"
    return matched_lots.groupBy(
        "wallet",
        F.expr("year(disposal_day) AS year"),
        F.expr(f"if(held_days > {long_term_days}, 'long', 'short') AS term"),
    ).agg(
        F.expr("sum(units) AS units"),
        F.expr(f"sum(if({is_priced}, 0, units)) AS unpriced_units"),
        F.expr(f"sum(if({is_priced}, cost_usd, 0)) AS cost_usd"),
        F.expr(f"sum(if({is_priced}, proceeds_usd, 0)) AS proceeds_usd"),
    )
