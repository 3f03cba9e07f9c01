"""Streaming reward program jobs. For ``folder`` and ``every``, see :func:`.feeds.run_stream`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import to_whole_coins
from chaintally.operators.addresses import require_any_program
from chaintally.operators.increments import (
    prune_ledger_for_outputs,
    prune_ledger_for_txs,
)
from chaintally.operators.programs import compute_participation, get_program_outputs
from chaintally.sources.inputs import Inputs
from chaintally.sources.tables import AppendTable, KeyedTable
from chaintally.streaming.feeds import run_stream, run_wallet_stream

_REWARD_FEED_SCHEMA = (
    "wallet string, program string, txid string, tx_time timestamp_ntz, "
    "ada_amount decimal(38,6), kind string"
)
_WINDOWS_SCHEMA = (
    "program string, window_start timestamp_ntz, outputs bigint, total decimal(38,0), "
    "largest decimal(38,0)"
)


def follow_txs(
    txs: DataFrame, inputs: Inputs, folder: str, every: str | None = None
) -> DataFrame:
    """Append the net coin amount for each wallet and program involved in a stream of ``tx`` rows."""
    rewards_table = AppendTable(inputs.spark, f"{folder}/rewards", _REWARD_FEED_SCHEMA)

    def process_batch(
        batch_df: DataFrame, batch_id: int, current_inputs: Inputs
    ) -> None:
        require_any_program(current_inputs.watchlist, rewards_table.read)
        participation = compute_participation(
            prune_ledger_for_txs(current_inputs.ledger, batch_df),
            current_inputs.wallets,
            current_inputs.watchlist,
        )
        kind = F.expr(
            "CASE WHEN net > 0 THEN 'gain' WHEN net < 0 THEN 'cost' ELSE 'even' END"
        )
        rewards_df = participation.withColumns(
            {"ada_amount": to_whole_coins("net"), "kind": kind}
        )
        rewards_table.write(rewards_df, f"batch-{batch_id}")

    run_wallet_stream(txs, inputs, folder, process_batch, every)
    return rewards_table.read()


def follow_program_activity(
    outputs: DataFrame, inputs: Inputs, folder: str, every: str | None = None
) -> DataFrame:
    """Aggregate streamed outputs per program over one-day windows that slide every six hours.

    There is no watermark: a late output updates all four windows that contain it.
    """
    windows = KeyedTable(
        inputs.spark, f"{folder}/windows", _WINDOWS_SCHEMA, ["program", "window_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_inputs = inputs.reopened()
        require_any_program(current_inputs.watchlist, windows.read)
        ledger = prune_ledger_for_outputs(current_inputs.ledger, batch_df)
        batch_aggregates = (
            ledger.with_time(get_program_outputs(ledger, current_inputs.watchlist))
            .withColumn("window", F.window("tx_time", "24 hours", "6 hours"))
            .groupBy("program", F.expr("window.start AS window_start"))
            .agg(
                F.expr("count(*) AS outputs"),
                F.expr("sum(value) AS total"),
                F.expr("max(value) AS largest"),
            )
        )
        merge_exprs = {
            "outputs": "sum(outputs)",
            "total": "sum(total)",
            "largest": "max(largest)",
        }
        windows.merge(batch_aggregates, f"batch-{batch_id}", merge_exprs)

    run_stream(outputs, folder, process_batch, every)
    return windows.read()
