"""Incrementally refresh saved histories.

A wallet's watermark (``mark``) is the highest block id in its history. A refresh fetches only outputs
in later blocks. Rows at or below the watermark are never reprocessed; use :mod:`.repair` for those.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators.addresses import prefilter_by_wallets
from chaintally.operators.increments import (
    prune_ledger_for_wallets,
    get_outputs_in_block_range,
    tx_id_lower_bound,
)
from chaintally.operators.joins import fits_broadcast, lookup, prefilter_by_keys
from chaintally.plans.history.scan import HISTORY_SELECT_EXPRS
from chaintally.sources.history_folder import HISTORY_COLUMNS, HistoryFolder
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, materialize_with_metric

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# A watermark of 0 is treated as missing and triggers a full load for the wallet.
_NO_WATERMARK_CONDITION = "coalesce(mark, 0) = 0"


def join_wallet_watermarks(wallets: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return ``wallet, mark, starts_over``, flagging saved histories with no watermark for a reload."""
    flagged = watermarks.selectExpr("*", f"{_NO_WATERMARK_CONDITION} AS starts_over")
    return wallets.join(flagged, "wallet", "left").fillna({"starts_over": False})


def _timestamp_recent_outputs(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Add timestamps to the outputs that may be above their wallet's watermark.

    To limit shuffling, outputs well below it are filtered at the scan and only the remaining txs are read.
    """
    recent = outputs.filter(
        F.expr(_NO_WATERMARK_CONDITION)
        | (F.col("tx_id") >= tx_id_lower_bound(ledger, "mark"))
    )
    recent, row_count = materialize_with_metric(checkpoint, recent, "count(*)")
    txs = prefilter_by_keys(
        ledger.table("tx"), recent.selectExpr("tx_id AS id"), row_count
    )
    return ledger.replacing(tx=txs).with_time(recent)


def get_rows_above_watermark(
    ledger: Ledger, wallets: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the rows that a refresh adds, with their ``tx_id`` and the wallet's ``starts_over`` flag."""
    ledger = prune_ledger_for_wallets(ledger, wallets)
    can_broadcast = fits_broadcast(ledger.txs)
    candidates = prefilter_by_wallets(
        ledger.outputs if can_broadcast else get_outputs_in_block_range(ledger), wallets
    )
    outputs = lookup(
        candidates.selectExpr("address AS wallet", "tx_id"),
        join_wallet_watermarks(wallets, watermarks),
        "wallet",
        spread_by="tx_id",
        sized_like=wallets,
    )
    timestamped = (
        ledger.with_time(outputs)
        if can_broadcast
        else _timestamp_recent_outputs(ledger, outputs)
    )
    new_rows = timestamped.filter(f"{_NO_WATERMARK_CONDITION} OR block_id > mark")
    return new_rows.selectExpr(*HISTORY_SELECT_EXPRS, "tx_id", "starts_over")


def refresh_history(inputs: Inputs, run_id: str | None = None) -> DataFrame:
    """Append new rows to the history folder and return them. Skip the write if there are none.

    Watermarks are read only from committed writes, so an interrupted run does not advance them.
    The commit is labelled with ``run_id``, if provided.
    """
    folder = inputs.history_folder
    wallets = inputs.required_wallets
    return refresh_folder(folder, inputs.ledger, wallets, run_id)


def refresh_folder(
    folder: HistoryFolder, ledger: Ledger, wallets: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Refresh ``folder`` as in :func:`refresh_history`, using an already loaded ledger and wallets."""
    new_rows = get_rows_above_watermark(ledger, wallets, folder.marks()).drop("tx_id")
    new_rows, row_count = materialize_with_metric(checkpoint, new_rows, "count(*)")
    log.info("found %d new history rows", row_count)
    if row_count:
        reloaded_wallets = new_rows.filter("starts_over").select("wallet").distinct()
        folder.append(new_rows, reloaded_wallets, run_id or "refresh")
    return new_rows.select(*HISTORY_COLUMNS)


def refresh_summary(
    ledger: Ledger, wallets: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Summarise what a refresh would add per wallet, and whether it would create or extend the history."""
    new_row_stats = (
        get_rows_above_watermark(ledger, wallets, watermarks)
        .groupBy("wallet")
        .agg(
            F.expr("count(*) AS new_rows"),
            F.expr("count(DISTINCT tx_id) AS new_txs"),
            F.expr("max(block_id) AS new_mark"),
        )
    )
    wallet_stats = join_wallet_watermarks(wallets, watermarks).join(
        new_row_stats, "wallet", "left"
    )
    return wallet_stats.fillna(0, ["new_rows", "new_txs"]).selectExpr(
        "wallet",
        "mark AS old_mark",
        "new_rows",
        "new_txs",
        "coalesce(new_mark, mark) AS new_mark",
        f"""CASE WHEN new_rows = 0 THEN 'none'
                 WHEN {_NO_WATERMARK_CONDITION} THEN 'create'
                 ELSE 'append' END AS action""",
    )


def newest_rows(history: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return each wallet's latest ``limit`` rows with their ``position``. Only those are shuffled."""
    newest_first = Window.partitionBy("wallet").orderBy(F.desc("timestamp"), "tx_hash")
    ranked = history.withColumn("position", F.row_number().over(newest_first))
    return ranked.filter(f"position <= {limit}")


def refresh_preview(
    ledger: Ledger, wallets: DataFrame, watermarks: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the latest rows a refresh would add per wallet, with the omitted row count in ``more``."""
    new_rows = checkpoint(
        get_rows_above_watermark(ledger, wallets, watermarks).select(*HISTORY_COLUMNS)
    )
    omitted_counts = new_rows.groupBy("wallet").agg(
        F.expr(f"greatest(count(*) - {limit}, 0) AS more")
    )
    return (
        newest_rows(new_rows, limit)
        .join(omitted_counts, "wallet")
        .select("wallet", "position", "tx_hash", "block_id", "timestamp", "more")
    )
