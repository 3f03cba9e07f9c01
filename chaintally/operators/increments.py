"""Prune the ledger to the rows needed by one incremental load or micro-batch.

Ids increase along the chain, so id ranges let Parquet skip all but the files near the batch. The
ranges are derived from the data, so out-of-order ids widen them without affecting correctness.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.addresses import collect_addresses_if_small
from chaintally.operators.joins import row_count_fits_broadcast, prefilter_by_keys
from chaintally.operators.ranges import IdRanges, is_worth_pruning
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, materialize_with_metric, written

_CHAIN_STRETCHES = 1000


@dataclass(frozen=True)
class ColumnBounds:
    """The minimum and maximum of a column; both are null if there are no rows."""

    low: Any
    high: Any

    @classmethod
    def of(cls, df: DataFrame, column: str) -> ColumnBounds:
        """Compute the bounds of a column."""
        return cls(*df.agg(F.min(column), F.max(column)).first())

    def covers(self, column: str) -> Column:
        """Return an inclusive range predicate that can be pushed down to a scan."""
        return F.col(column).between(self.low, self.high)

    def split(self, num_splits: int) -> list[ColumnBounds]:
        """Split this integer range into consecutive ranges of equal width."""
        starts = [
            self.low + (self.high + 1 - self.low) * n // num_splits
            for n in range(num_splits + 1)
        ]
        return [
            ColumnBounds(start, next_start - 1)
            for start, next_start in pairwise(starts)
        ]


def tx_id_lower_bound(ledger: Ledger, block_column: str) -> Column:
    """Return a lower bound on the tx ids in the block given by ``block_column`` and later blocks.

    Outputs have a tx id but no block id, so this lets a block filter run at the outputs scan. The
    bound comes from splitting the chain into up to 1,000 buckets and taking the minimum tx id from
    each bucket onward.
    """
    bounds = ColumnBounds.of(ledger.txs, "block_id")
    if bounds.low is None:
        return F.lit(None)
    bucket_width = (bounds.high - bounds.low) // _CHAIN_STRETCHES + 1
    last_bucket = (bounds.high - bounds.low) // bucket_width

    def bucket_expr(column: str) -> str:
        return f"int(least(greatest({column} - {bounds.low}L, 0) div {bucket_width}, {last_bucket}))"

    min_tx_ids = dict(
        ledger.txs.groupBy(F.expr(bucket_expr("block_id"))).min("tx_id").collect()
    )
    suffix_mins = accumulate(
        (
            min_tx_ids.get(n, min_tx_ids[last_bucket])
            for n in range(last_bucket, -1, -1)
        ),
        min,
    )
    return F.expr(
        f"array({', '.join(map(str, suffix_mins))})[{last_bucket} - {bucket_expr(block_column)}]"
    )


def get_outputs_in_block_range(ledger: Ledger) -> DataFrame:
    """Return the outputs, excluding those of txs outside the ledger's block range."""
    txs = ledger.txs.filter(
        ColumnBounds.of(ledger.blocks, "block_id").covers("block_id")
    )
    return ledger.outputs.filter(ColumnBounds.of(txs, "tx_id").covers("tx_id"))


def _filter_by_id_ranges(
    table: DataFrame, column: str, batch: DataFrame, batch_column: str
) -> DataFrame:
    return table.filter(IdRanges.of(batch, batch_column, table).covers(column))


def _prune_ledger_blocks(ledger: Ledger, txs: DataFrame) -> Ledger:
    pruned_blocks = _filter_by_id_ranges(
        ledger.table("chain_block"), "id", txs, "block_id"
    )
    return ledger.replacing(tx=txs, chain_block=pruned_blocks)


def prune_ledger_for_outputs(ledger: Ledger, outputs: DataFrame) -> Ledger:
    """Prune the ledger to what is needed to timestamp the given ``tx_out`` rows."""
    pruned_txs = _filter_by_id_ranges(ledger.table("tx"), "id", outputs, "tx_id")
    return _prune_ledger_blocks(ledger, pruned_txs).replacing(tx_out=outputs)


def prune_ledger_for_wallets(ledger: Ledger, wallets: DataFrame) -> Ledger:
    """Prune the ledger for timestamping outputs paid to the wallets; a no-op for a long list."""
    if (addresses := collect_addresses_if_small(wallets)) is None:
        return ledger
    outputs = ledger.table("tx_out").filter(F.col("address").isin(addresses))
    if is_worth_pruning(ledger.txs):
        return prune_ledger_for_outputs(ledger, written(outputs))
    return ledger.replacing(tx_out=outputs)


def fetch_source_outputs(
    ledger: Ledger, source_txs: DataFrame, source_count: int
) -> DataFrame:
    """Return ``tx_out`` rows for the ``source_count`` source txs, and possibly for nearby txs."""
    return prefilter_by_keys(
        _filter_by_id_ranges(ledger.table("tx_out"), "tx_id", source_txs, "tx_id"),
        source_txs,
        source_count,
    )


def prune_ledger_for_txs(ledger: Ledger, txs: DataFrame) -> Ledger:
    """Prune the ledger for valuing ``tx`` rows, keeping their inputs and created or spent outputs.

    A tx can spend an output of any age. Such outputs are fetched with separate id ranges, so an old
    output costs one page read rather than a scan of the chain since its creation. They are
    checkpointed only if there are few; a large batch reads them directly from the source.
    """
    outputs = ledger.table("tx_out")
    batch_ranges = IdRanges.of(txs, "id", outputs)
    inputs = ledger.table("tx_in").filter(batch_ranges.covers("tx_in_id"))
    external_tx_ids = inputs.filter(~batch_ranges.covers("tx_out_id")).selectExpr(
        "tx_out_id AS tx_id"
    )
    source_txs, source_count = materialize_with_metric(
        checkpoint, external_tx_ids, "count(*)"
    )
    source_outputs = fetch_source_outputs(ledger, source_txs, source_count).filter(
        ~batch_ranges.covers("tx_id")
    )
    if row_count_fits_broadcast(txs.sparkSession, source_count):
        source_outputs = checkpoint(source_outputs)
    pruned_outputs = outputs.filter(batch_ranges.covers("tx_id")).unionByName(
        source_outputs
    )
    return _prune_ledger_blocks(
        ledger, txs.filter(batch_ranges.covers("id"))
    ).replacing(tx_in=inputs, tx_out=pruned_outputs)


def prune_ledger_for_blocks(ledger: Ledger, blocks: DataFrame) -> Ledger:
    """Prune the ledger for valuing the txs in the given blocks, identified by ``block_id``.

    The result contains no other blocks, so extra txs within the id ranges are dropped when
    timestamps are joined.
    """
    pruned_txs = _filter_by_id_ranges(
        ledger.table("tx"), "block_id", blocks, "block_id"
    )
    selected_blocks = ledger.table("chain_block").join(
        blocks.selectExpr("block_id AS id"), "id", "left_semi"
    )
    return prune_ledger_for_txs(
        ledger.replacing(chain_block=selected_blocks), pruned_txs
    )
