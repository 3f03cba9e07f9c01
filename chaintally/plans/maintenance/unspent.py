"""Maintain a table of unspent outputs (UTXOs) from outputs and inputs that arrive in any order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.operators.flows import tag_wallet_outputs
from chaintally.operators.increments import ColumnBounds
from chaintally.operators.joins import prefilter_by_keys, anti_join_keys
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import OUTPOINT, Ledger
from chaintally.sources.scratch import materialize_with_metric, written
from chaintally.sources.tables import KeyedTable

_SCHEMA = "tx_id bigint, out_index int, wallet string, value decimal(20,0), load_no int, is_spent boolean"
_CANCELLED_CONDITION = "is_spent AND load_no IS NOT NULL"


@dataclass(frozen=True)
class LoadBatch:
    """Outputs and inputs that are loaded together. Each row belongs to only one batch."""

    outputs: DataFrame
    inputs: DataFrame

    @classmethod
    def of_period(
        cls, ledger: Ledger, since: datetime | None, until: datetime | None
    ) -> LoadBatch:
        """Build a batch from the outputs and inputs of the txs in a period."""
        txs = ledger.during(since, until).tx_times
        tx_bounds = ColumnBounds.of(txs, "tx_id")
        outputs = ledger.outputs.filter(tx_bounds.covers("tx_id"))
        inputs = ledger.inputs.filter(tx_bounds.covers("spent_by"))
        return cls(outputs, inputs)._by_tx(
            txs.filter(tx_bounds.covers("tx_id")), within=True
        )

    @classmethod
    def undated(cls, ledger: Ledger) -> LoadBatch:
        """Build a batch from the outputs and inputs whose tx or block row is missing."""
        return cls(ledger.outputs, ledger.inputs)._by_tx(ledger.tx_times, within=False)

    def _by_tx(self, txs: DataFrame, *, within: bool) -> LoadBatch:
        """Keep the rows that belong to ``txs`` if ``within`` is true, otherwise all other rows.

        Unmatched txs are found from id columns alone, so at most their rows are shuffled.
        """
        tx_ids = self.outputs.select("tx_id").union(self.inputs.select("spent_by"))
        unmatched_ids = tx_ids.distinct().join(
            txs.selectExpr("tx_id", "true AS known"), "tx_id", "left"
        )
        unmatched_ids, count = materialize_with_metric(
            written, unmatched_ids.filter("known IS NULL").drop("known"), "count(*)"
        )

        def filter_rows(df: DataFrame, column: str) -> DataFrame:
            if within:
                return anti_join_keys(df, unmatched_ids.toDF(column), count)
            candidates = prefilter_by_keys(df, unmatched_ids.toDF(column), count)
            return candidates.join(
                unmatched_ids.toDF("other"), F.expr(f"{column} <=> other"), "left_semi"
            )

        return LoadBatch(
            filter_rows(self.outputs, "tx_id"), filter_rows(self.inputs, "spent_by")
        )


class UtxoState:
    """State table of unspent outputs and of inputs whose output has not been loaded yet.

    A row is deleted once both its output and its input have arrived, in either order. Outputs to
    untracked addresses are stored too, without the address, so that their inputs are also matched
    and the table stays the size of the chain's UTXO set instead of growing with its history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, OUTPOINT)

    def apply(self, batch: LoadBatch, wallets: DataFrame, load_no: int) -> DataFrame:
        """Merge a batch idempotently and return the new state of the affected outputs.

        A row's ``load_no`` is the load that contained the output, or null if only the input has
        arrived. An output that is created and spent within the same batch is never written.
        """
        created = tag_wallet_outputs(batch.outputs, wallets).selectExpr(
            *OUTPOINT, "wallet", "value", f"{load_no} AS load_no"
        )
        spent = batch.inputs.selectExpr(*OUTPOINT, "true AS is_spent")
        updates = created.join(spent, OUTPOINT, "full").fillna({"is_spent": False})
        merge_aggregates = {
            name: f"max({name})" for name in ("wallet", "value", "load_no", "is_spent")
        }
        return self._table.merge(
            updates.filter(f"NOT ({_CANCELLED_CONDITION})"),
            f"load-{load_no}",
            merge_aggregates,
            delete_when=_CANCELLED_CONDITION,
        )

    def of_wallets(self) -> DataFrame:
        """Return ``tx_id, out_index, wallet, value, load_no`` for the tracked wallets' UTXOs."""
        # Once a key has a wallet, all its later rows do too, so the filter can be pushed down.
        return self._table.read(lambda df: df.filter("wallet IS NOT NULL")).drop(
            "is_spent"
        )


def merge_unspent_outputs(
    inputs: Inputs,
    table: str,
    load_no: int,
    since: datetime | None = None,
    until: datetime | None = None,
    undated: bool = False,
) -> DataFrame:
    """Merge a period, or the ``undated`` rows, into ``table`` and return the wallets' UTXOs.

    Loads can arrive in any order, but their periods must not overlap.
    """
    batch = (
        LoadBatch.undated(inputs.ledger)
        if undated
        else LoadBatch.of_period(inputs.ledger, since, until)
    )
    state = UtxoState(inputs.spark, table)
    state.apply(batch, inputs.required_wallets, load_no)
    return state.of_wallets()
