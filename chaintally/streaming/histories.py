"""Streaming wallet history jobs. For ``folder`` and ``every``, see :func:`.feeds.run_stream`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.text import to_lower_hex
from chaintally.operators.flows import wallet_outputs
from chaintally.operators.increments import prune_ledger_for_outputs
from chaintally.operators.saved_lines import parse_lines
from chaintally.plans.history.scan import HISTORY_SELECT_EXPRS
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, materialize_with_metric
from chaintally.sources.tables import AppendTable, KeyedTable
from chaintally.streaming.feeds import (
    run_stream,
    run_wallet_stream,
    select_feed_rows,
    union_feeds,
)

_HISTORY_SCHEMA = "wallet string, tx_hash string, out_index int, block_id bigint, timestamp timestamp_ntz"
_PENDING_OUTPUTS_SCHEMA = (
    "output_id bigint, wallet string, tx_id bigint, tx_hash string, block_id bigint, "
    "timestamp timestamp_ntz"
)
_SEEN_TXS_SCHEMA = "tx_id bigint, hash binary, block_id bigint"
_SEEN_BLOCKS_SCHEMA = "block_id bigint, tx_time timestamp_ntz"
_UPLOAD_COUNTS_SCHEMA = (
    "wallet string, lines bigint, hashes bigint, distinct_txs bigint, mark bigint"
)


def follow_outputs(
    outputs: DataFrame, inputs: Inputs, folder: str, every: str | None = None
) -> DataFrame:
    """Append a history row for every wallet output in a stream of ``tx_out`` rows.

    The ledger and wallets are reloaded for each micro-batch, so they may grow. An output's tx and
    block must arrive before it; if that is not guaranteed, use :func:`follow_separate_feeds`.
    """
    history = AppendTable(inputs.spark, f"{folder}/history", _HISTORY_SCHEMA)

    def process_batch(
        batch_df: DataFrame, batch_id: int, current_inputs: Inputs
    ) -> None:
        ledger = prune_ledger_for_outputs(current_inputs.ledger, batch_df)
        history_df = ledger.with_time(wallet_outputs(ledger, current_inputs.wallets))
        history.write(
            history_df.selectExpr(*HISTORY_SELECT_EXPRS, "out_index"),
            f"batch-{batch_id}",
        )

    run_wallet_stream(outputs, inputs, folder, process_batch, every)
    return history.read()


def follow_separate_feeds(
    outputs: DataFrame,
    txs: DataFrame,
    blocks: DataFrame,
    inputs: Inputs,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Build the history by joining independent streams of outputs, txs and blocks.

    A wallet output stays pending, with no timeout, until its tx and that tx's block arrive. Each
    micro-batch writes the outputs it completes and all that are still pending, so the history is
    the completed rows of every batch plus the pending rows of the latest one.
    """
    spark = inputs.spark
    seen_txs = AppendTable(spark, f"{folder}/txs", _SEEN_TXS_SCHEMA, ["tx_id"])
    seen_blocks = AppendTable(
        spark, f"{folder}/blocks", _SEEN_BLOCKS_SCHEMA, ["block_id"]
    )
    history = AppendTable(spark, f"{folder}/history", _PENDING_OUTPUTS_SCHEMA)

    def read_pending_outputs() -> DataFrame:
        return history.latest().filter("timestamp IS NULL")

    def process_batch(
        batch_df: DataFrame, batch_id: int, current_inputs: Inputs
    ) -> None:
        label = f"batch-{batch_id}"
        batch_ledger = Ledger(lambda table: select_feed_rows(batch_df, table))
        seen_txs.write(batch_ledger.txs, label)
        seen_blocks.write(batch_ledger.blocks, label)
        new_outputs = wallet_outputs(batch_ledger, current_inputs.wallets).drop(
            "out_index", "value"
        )
        pending = read_pending_outputs().unionByName(
            new_outputs, allowMissingColumns=True
        )
        pending, pending_count = materialize_with_metric(
            checkpoint, pending, "count(*)"
        )
        known_txs = seen_txs.look_up(
            pending.filter("tx_hash IS NULL"), pending_count
        ).select(
            "tx_id",
            to_lower_hex("hash").alias("found_hash"),
            F.expr("block_id AS found_block"),
        )
        with_tx = checkpoint(
            pending.join(known_txs, "tx_id", "left")
            .withColumn("tx_hash", F.coalesce("tx_hash", "found_hash"))
            .withColumn("block_id", F.coalesce("block_id", "found_block"))
        )
        known_blocks = seen_blocks.look_up(
            with_tx.filter("block_id IS NOT NULL"), pending_count
        )
        # Outputs without a tx use their own id as the join key to avoid skew on null keys.
        with_block = with_tx.withColumn(
            "sought", F.coalesce("block_id", "output_id")
        ).join(known_blocks.withColumnRenamed("block_id", "sought"), "sought", "left")
        timestamp = F.expr("if(block_id IS NULL, NULL, tx_time)")
        history.write(with_block.withColumn("timestamp", timestamp), label)

    feeds = union_feeds(tx_out=outputs, tx=txs, chain_block=blocks)
    run_wallet_stream(feeds, inputs, folder, process_batch, every)
    history_df = (
        history.read()
        .filter("timestamp IS NOT NULL")
        .unionByName(read_pending_outputs())
    )
    return history_df.drop("tx_id").selectExpr(
        "*",
        """CASE WHEN tx_hash IS NULL THEN 'waiting_tx'
                WHEN timestamp IS NULL THEN 'waiting_block'
                ELSE 'complete' END AS status""",
    )


def follow_uploads(
    lines: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Ingest history lines, tracking each wallet's distinct tx hashes, counts and high-water mark."""
    spark = lines.sparkSession
    key_columns = ["wallet", "tx_hash"]
    hashes = AppendTable(
        spark, f"{folder}/hashes", "wallet string, tx_hash string", key_columns
    )
    counts = KeyedTable(spark, f"{folder}/counts", _UPLOAD_COUNTS_SCHEMA, ["wallet"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        parsed = parse_lines(batch_df)
        uploaded = parsed.filter("tx_hash IS NOT NULL").select(*key_columns).distinct()
        uploaded, uploaded_count = materialize_with_metric(
            checkpoint, uploaded, "count(*)"
        )
        existing_hashes = hashes.look_up(uploaded, uploaded_count)
        new_hashes = hashes.write(
            uploaded.join(existing_hashes, key_columns, "left_anti"), label
        )
        batch_counts = (
            parsed.unionByName(
                new_hashes.selectExpr("wallet", "1 AS unseen"), allowMissingColumns=True
            )
            .groupBy("wallet")
            .agg(
                F.expr("count_if(unseen IS NULL) AS lines"),
                F.expr("count(tx_hash) AS hashes"),
                F.expr("count(unseen) AS distinct_txs"),
                F.expr("max(mark_block) AS mark"),
            )
        )
        sum_exprs = {
            name: f"sum({name})" for name in ("lines", "hashes", "distinct_txs")
        }
        counts.merge(batch_counts, label, {**sum_exprs, "mark": "max(mark)"})

    run_stream(lines, folder, process_batch, every)
    return counts.read()
