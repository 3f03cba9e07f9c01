"""Truncate tables copied at different times to a consistent cutoff in the chain.

The indexer writes a block's rows to several tables, which are copied sequentially. The last block
present in all of them may therefore be incomplete in some. A refresh that read it would advance
its watermarks past late-arriving outputs, and no later refresh would fetch them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.operators.increments import ColumnBounds
from chaintally.operators.joins import prefilter_by_keys
from chaintally.plans.intake.snapshot import open_source, write_snapshot
from chaintally.sources.ledger import SnapshotLayout, Ledger, read_snapshot_metadata
from chaintally.sources.schemas import LEDGER_TABLES
from chaintally.sources.scratch import materialize_with_metric, written
from chaintally.threads import run_concurrently

# The copied tables end close together, so search this many trailing blocks first for each maximum.
FIRST_TAIL_BLOCKS = 4096

_TAIL_GROWTH_FACTOR = 64


@dataclass(frozen=True)
class Cut:
    """Upper bounds for blocks (``frontier``, exclusive) and for tx and output ids (inclusive).

    A bound is None if no rows fall within it.
    """

    frontier: int | None
    last_tx: int | None
    last_output: int | None

    @classmethod
    def below(cls, ledger: Ledger, frontier: int | None) -> Cut:
        """Compute the cutoff that ends just before block ``frontier``."""
        last_tx = ColumnBounds.of(
            ledger.txs.filter(F.col("block_id") < frontier), "tx_id"
        ).high
        outputs = ledger.outputs.filter(F.col("tx_id") <= last_tx)
        return cls(frontier, last_tx, ColumnBounds.of(outputs, "output_id").high)

    @classmethod
    def of_snapshot(cls, spark: SparkSession, snapshot: str) -> Cut | None:
        """Read the latest snapshot's cutoff, or return None if it was written without one."""
        bounds = read_snapshot_metadata(spark, snapshot).get("cut")
        return bounds and cls(**bounds)

    def keeps(self, table: str) -> Column:
        """Return a table's cutoff predicate, which can be pushed down to files or a database."""
        return {
            "chain_block": F.col("id") < self.frontier,
            "tx": F.col("block_id") < self.frontier,
            "tx_out": F.col("tx_id") <= self.last_tx,
            "tx_in": F.col("tx_in_id") <= self.last_tx,
            "ma_tx_out": F.col("tx_out_id") <= self.last_output,
            "ma_tx_mint": F.col("tx_id") <= self.last_tx,
            "multi_asset": F.lit(True),
        }[table]

    def applied_to(self, ledger: Ledger) -> Ledger:
        """Filter every ledger table to the rows within this cutoff."""
        return Ledger(lambda table: ledger.table(table).filter(self.keeps(table)))


def _find_referencing_rows(
    rows: DataFrame, column: str, targets: DataFrame
) -> DataFrame:
    """Join ``rows`` to the ``id, block_id`` targets on foreign key ``column``, adding the block."""
    stats_expr = f"struct(min({column}), max({column}), count(*))"
    targets, (low, high, count) = materialize_with_metric(
        written, targets.toDF(column, "block_id"), stats_expr
    )
    rows_in_range = rows.filter(ColumnBounds(low, high).covers(column))
    return prefilter_by_keys(rows_in_range, targets.select(column), count).join(
        targets, column
    )


def _find_last_block(
    ledger: Ledger, blocks: ColumnBounds, follow: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Return the highest block id that ``follow`` finds in an expanding range of trailing txs."""
    tail_size = FIRST_TAIL_BLOCKS
    scanned_all = blocks.high is None
    while not scanned_all:
        first_block = max(blocks.high - tail_size + 1, blocks.low)
        tail_txs = ledger.txs.filter(F.col("block_id") >= first_block).select(
            "tx_id", "block_id"
        )
        if (
            last_block := ColumnBounds.of(follow(tail_txs), "block_id").high
        ) is not None:
            return last_block
        tail_size = tail_size * _TAIL_GROWTH_FACTOR
        scanned_all = first_block == blocks.low
    return None


def get_max_block_per_table(ledger: Ledger) -> dict[str, int | None]:
    """Return the highest block id referenced by each of the five tables that grow with every block.

    Orphan rows, whose tx or output is missing, are ignored. A table with only orphans maps to None.
    """
    find_outputs = partial(_find_referencing_rows, ledger.outputs, "tx_id")
    find_inputs = partial(_find_referencing_rows, ledger.inputs, "spent_by")

    def find_tokens(txs: DataFrame) -> DataFrame:
        return _find_referencing_rows(
            ledger.tokens,
            "output_id",
            find_outputs(txs).select("output_id", "block_id"),
        )

    block_bounds = ColumnBounds.of(ledger.txs, "block_id")
    max_blocks = run_concurrently(
        ledger.txs.sparkSession,
        lambda: ColumnBounds.of(ledger.blocks, "block_id").high,
        *(
            partial(_find_last_block, ledger, block_bounds, find_rows)
            for find_rows in (find_outputs, find_inputs, find_tokens)
        ),
    )
    return dict(
        zip(["chain_block", "tx_out", "tx_in", "ma_tx_out"], max_blocks),
        tx=block_bounds.high,
    )


def cut_ledger(
    spark: SparkSession,
    source: str,
    snapshot: str,
    link_spends: bool = False,
    buckets: int | None = None,
    index_hashes: bool = False,
) -> DataFrame:
    """Load the ledger into a snapshot, keeping only the blocks that are complete in all tables.

    Rows at or after the smallest per-table maximum block (``reach``) are deferred to a later load,
    and the bounds are saved in the snapshot metadata. All tables switch to the new cutoff
    atomically. Return each table's ``reach``, stored ``kept_rows`` and deferred ``held_rows``.
    """
    ledger = open_source(spark, source)
    max_blocks = get_max_block_per_table(ledger)
    cutoff = Cut.below(ledger, min(set(max_blocks.values()) - {None}, default=None))
    layout = SnapshotLayout(link_spends, buckets, index_hashes)
    snapshot_ledger = write_snapshot(
        cutoff.applied_to(ledger), snapshot, layout, cut=asdict(cutoff)
    )

    def count_rows(table: str) -> DataFrame:
        deferred = ledger.table(table).filter(
            ~cutoff.keeps(table) | cutoff.keeps(table).isNull()
        )
        flagged = (
            snapshot_ledger.table(table)
            .selectExpr("true AS kept")
            .union(deferred.selectExpr("false"))
        )
        return flagged.select(
            F.lit(table).alias("table_name"),
            F.lit(max_blocks.get(table)).cast("bigint").alias("reach"),
            F.expr("count_if(kept) AS kept_rows"),
            F.expr("count_if(NOT kept) AS held_rows"),
        )

    return reduce(DataFrame.unionByName, map(count_rows, LEDGER_TABLES))
