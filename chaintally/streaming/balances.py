"""Streaming wallet balances. For ``folder`` and ``every``, see :func:`.feeds.run_stream`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.flows import wallet_outputs
from chaintally.plans.maintenance.unspent import LoadBatch, UtxoState
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.tables import KeyedTable
from chaintally.streaming.feeds import run_wallet_stream, select_feed_rows, union_feeds

_BALANCES_SCHEMA = (
    "wallet string, outputs bigint, received decimal(38,0), unspent_outputs bigint, "
    "balance decimal(38,0)"
)
_METRIC_COLUMNS = ["outputs", "received", "unspent_outputs", "balance"]


def follow_balances(
    outputs: DataFrame,
    spends: DataFrame,
    inputs: Inputs,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain wallet balances from the ``tx_out`` and ``tx_in`` feeds.

    An input that arrives before its output is kept in state and marks the output as spent once it
    arrives. Only the wallets affected by a batch are written.
    """
    utxo_state = UtxoState(inputs.spark, f"{folder}/open_outputs")
    balances = KeyedTable(
        inputs.spark, f"{folder}/balances", _BALANCES_SCHEMA, ["wallet"]
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, current_inputs: Inputs
    ) -> None:
        batch_ledger = Ledger(lambda table: select_feed_rows(batch_df, table))
        wallets = current_inputs.wallets
        utxo_changes = utxo_state.apply(
            LoadBatch(batch_ledger.outputs, batch_ledger.inputs), wallets, batch_id
        )
        delta_expr = f"(int(load_no = {batch_id}) - int(is_spent))"
        balance_deltas = utxo_changes.filter("wallet IS NOT NULL").selectExpr(
            "wallet",
            f"{delta_expr} AS unspent_outputs",
            f"{delta_expr} * value AS balance",
        )
        wallet_deltas = (
            wallet_outputs(batch_ledger, wallets)
            .selectExpr("wallet", "1 AS outputs", "value AS received")
            .unionByName(balance_deltas, allowMissingColumns=True)
            .groupBy("wallet")
            .agg(
                *(
                    F.expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in _METRIC_COLUMNS
                )
            )
        )
        balances.merge(
            wallet_deltas,
            f"batch-{batch_id}",
            {name: f"sum({name})" for name in _METRIC_COLUMNS},
        )

    feeds = union_feeds(tx_out=outputs, tx_in=spends)
    run_wallet_stream(feeds, inputs, folder, process_batch, every)
    return balances.read()
