"""Extract the subset of the ledger needed to report on a few wallets.

Starting from the wallets' txs, each table is filtered by ids from the previous one, expressed as
ranges so that Parquet can skip pages. A single-wallet report therefore reads about one page per tx
and table, regardless of chain length. For many wallets or a small ledger, a full scan is cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintally.operators.addresses import collect_addresses_if_small
from chaintally.operators.flows import spends, wallet_outputs
from chaintally.operators.joins import semi_join_keys
from chaintally.operators.ranges import IdRanges, is_worth_pruning
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import written


def _fetch_by_ids(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Materialize the rows whose ``column`` is in ``ids``, a materialized single-column table."""
    ids = ids.toDF(column)
    candidates = table.filter(IdRanges.of(ids, column, table).covers(column))
    return written(semi_join_keys(candidates, ids, ids.count()))


def extract_ledger(ledger: Ledger, tx_ids: DataFrame) -> Ledger:
    """Return a lazily loaded ledger of the given txs and everything they spend or create."""
    ids = written(tx_ids.select("tx_id").distinct())
    key_filters = {
        "tx": lambda: ("id", ids),
        "chain_block": lambda: ("id", subset.txs.select("block_id")),
        "tx_in": lambda: ("tx_in_id", ids),
        "tx_out": lambda: ("tx_id", ids.union(subset.inputs.select("tx_id"))),
        "ma_tx_out": lambda: ("tx_out_id", subset.outputs.select("output_id")),
    }

    def load_table(name: str) -> DataFrame:
        full_table = ledger.table(name)
        return (
            _fetch_by_ids(full_table, *key_filters[name]())
            if name in key_filters
            else full_table
        )

    subset = Ledger(load_table)
    return subset


def _should_extract(ledger: Ledger, wallets: DataFrame) -> bool:
    return collect_addresses_if_small(wallets) is not None and is_worth_pruning(
        ledger.outputs
    )


def extract_for_saved_txs(
    ledger: Ledger, wallets: DataFrame, saved_txs: DataFrame
) -> Ledger:
    """Return a ledger for valuing the wallets' ``saved_txs``, identified by ``txid``."""
    if not _should_extract(ledger, wallets):
        return ledger
    txids = written(saved_txs.select("txid"))
    return extract_ledger(
        ledger, semi_join_keys(ledger.tx_ids_near(txids), txids, txids.count())
    )


def extract_for_wallet_txs(
    ledger: Ledger, wallets: DataFrame, *, spending: bool
) -> Ledger:
    """Return a ledger for valuing the wallets' incoming txs, plus outgoing ones if ``spending``."""
    if not _should_extract(ledger, wallets):
        return ledger
    received = written(wallet_outputs(ledger, wallets))
    ids = received.select("tx_id")
    if spending:
        inputs = _fetch_by_ids(ledger.table("tx_in"), "tx_out_id", ids)
        ids = ids.union(
            spends(ledger.replacing(tx_in=inputs), received).select("tx_id")
        )
    return extract_ledger(ledger, ids)
