"""Streaming job for the chain tip, where blocks can still be rolled back.

The job reads a feed of chain events, which must arrive in ``event_no`` order:

``forward``
    Block ``block_id`` was added. Its rows must already be in the ledger.
``rollback``
    The chain rolled back to block ``block_id``, invalidating all later blocks.

Delivery is at-least-once; redelivered events are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.amounts import to_whole_coins
from chaintally.operators.flows import compute_wallet_flows
from chaintally.operators.addresses import require_any_program
from chaintally.operators.increments import prune_ledger_for_blocks
from chaintally.operators.programs import watched_outputs
from chaintally.operators.ranges import IdRanges
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import checkpoint
from chaintally.sources.tables import AppendTable
from chaintally.streaming.feeds import run_wallet_stream

CHAIN_EVENTS = "event_no bigint, event string, block_id bigint"

_ENTRIES_SCHEMA = (
    "event_no bigint, wallet string, entry string, program string, txid string, block_id bigint, "
    "tx_time timestamp_ntz, ada_amount decimal(38,6)"
)


def _get_canonical_blocks(events: DataFrame) -> DataFrame:
    """Return the ``forward`` events that are not reverted by a later rollback in ``events``."""
    with_recency = events.withColumn("recency", -F.col("event_no"))
    rollback_depth = {"deepest": F.expr("if(event = 'rollback', -block_id, NULL)")}
    with_depth = with_running_aggregates(
        with_recency, [], ["recency"], maxima=rollback_depth
    )
    return with_depth.filter(
        "event = 'forward' AND (deepest IS NULL OR block_id <= -deepest)"
    )


def _build_entries(blocks: DataFrame, inputs: Inputs) -> DataFrame:
    """Build a history entry per wallet and tx in ``blocks``, and a reward per paying program."""
    ledger = prune_ledger_for_blocks(inputs.ledger, blocks)
    outputs_by_tx = watched_outputs(ledger, inputs.watchlist).groupBy("tx_id")
    flows = compute_wallet_flows(ledger, inputs.wallets).join(
        outputs_by_tx.agg(F.expr("collect_set(program) AS programs")), "tx_id", "left"
    )
    programs_expr = "if(net > 0 AND programs IS NOT NULL, programs, array())"
    return (
        ledger.with_time_in_bulk(flows, per_block=blocks)
        .withColumn(
            "program", F.expr(f"explode(array_prepend({programs_expr}, string(NULL)))")
        )
        .withColumn("entry", F.expr("if(program IS NULL, 'history', 'reward')"))
        .withColumn("ada_amount", to_whole_coins("net"))
    )


def follow_chain_tip(
    events: DataFrame, inputs: Inputs, folder: str, every: str | None = None
) -> DataFrame:
    """Emit each block's history and reward entries immediately, and retract them on rollback.

    Entries are appended to ``<folder>/reported``. A rollback copies the invalidated entries to
    ``<folder>/withdrawn`` so downstream consumers can be notified. A re-included tx is emitted
    again under its new block's ``event_no``. Returns all entries with their ``status`` (live or
    withdrawn). For ``folder`` and ``every``, see :func:`.feeds.run_stream`.
    """
    reported = AppendTable(inputs.spark, f"{folder}/reported", _ENTRIES_SCHEMA)
    withdrawn = AppendTable(inputs.spark, f"{folder}/withdrawn", _ENTRIES_SCHEMA)
    event_log = AppendTable(inputs.spark, f"{folder}/events", CHAIN_EVENTS)

    def read_entries(predicate: str = "true") -> DataFrame:
        retractions = (
            withdrawn.read()
            .filter(predicate)
            .selectExpr("event_no", "'withdrawn' AS status")
        )
        entries = (
            reported.read()
            .filter(predicate)
            .join(retractions.distinct(), "event_no", "left")
        )
        return entries.fillna({"status": "live"})

    def process_batch(
        batch_df: DataFrame, batch_id: int, current_inputs: Inputs
    ) -> None:
        require_any_program(
            current_inputs.watchlist, lambda: reported.read().filter("entry = 'reward'")
        )
        label = f"batch-{batch_id}"
        prior_events = event_log.read(before=label)
        prior_in_range = prior_events.filter(
            IdRanges.of(batch_df, "event_no", prior_events).covers("event_no")
        )
        new_events = checkpoint(batch_df.subtract(prior_in_range))
        min_event_no, forward_count, fork_block_id = new_events.selectExpr(
            "min(event_no)",
            "count_if(event = 'forward')",
            "min(if(event = 'rollback', block_id, NULL))",
        ).first()
        if not prior_events.filter(F.col("event_no") >= min_event_no).isEmpty():
            raise InputError(f"chain event {min_event_no} arrived after a later one")
        # Write retractions first so that they exclude the entries emitted by this batch.
        if fork_block_id is not None:
            withdrawn.write(
                read_entries(f"block_id > {fork_block_id}").filter("status = 'live'"),
                label,
            )
        if forward_count:
            new_blocks = (
                new_events
                if fork_block_id is None
                else checkpoint(_get_canonical_blocks(new_events))
            )
            reported.write(_build_entries(new_blocks, current_inputs), label)
        event_log.write(new_events, label)

    run_wallet_stream(events, inputs, folder, process_batch, every)
    return read_entries()
