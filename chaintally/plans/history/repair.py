"""Reconcile saved histories with the ledger.

A refresh is append-only, so it cannot fix a missing row, a rolled-back tx, or a tx that a fork
moved to another block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.flows import wallet_outputs
from chaintally.operators.joins import lookup
from chaintally.operators.saved_lines import marks, parse_lines, filter_tracked_lines
from chaintally.plans.history.scan import HISTORY_SELECT_EXPRS
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint

_REPAIR_KEY = ["wallet", "tx_hash"]


def compute_repairs(
    ledger: Ledger, wallets: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per wallet and hash to insert, update or delete, with the ledger's block and time.

    ``outputs`` is the expected row count for the tx. Missing txs are inserted up to the wallet's
    watermark, or up to the ledger's block for a saved tx if that is higher, since an update can
    advance the watermark that far. Later txs are left to the next refresh.
    """
    tracked_lines = filter_tracked_lines(history, wallets)
    saved = (
        parse_lines(tracked_lines)
        .filter("tx_hash IS NOT NULL")
        .groupBy(*_REPAIR_KEY)
        .agg(
            F.expr("bool_or(saved_block IS NULL) AS unreadable"),
            F.expr("min(saved_block) AS lowest"),
            F.expr("max(saved_block) AS highest"),
            F.expr("max(mark_block) AS marked"),
        )
    )
    output_counts = wallet_outputs(ledger, wallets).groupBy("wallet", "tx_id").count()
    expected = ledger.with_time(output_counts).selectExpr(
        *HISTORY_SELECT_EXPRS, "count AS outputs"
    )
    compared = saved.join(expected, _REPAIR_KEY, "full").selectExpr(
        *_REPAIR_KEY,
        """CASE WHEN outputs IS NULL THEN 'delete'
                WHEN unreadable IS NULL THEN 'insert'
                WHEN unreadable OR lowest != block_id OR highest != block_id THEN 'update'
           END AS action""",
        "block_id",
        "timestamp",
        "outputs",
        "unreadable IS NOT NULL AND block_id > coalesce(marked, block_id - 1) AS is_ahead",
    )
    differences = checkpoint(compared.filter("action IS NOT NULL OR is_ahead"))
    candidate_watermarks = differences.filter("is_ahead").selectExpr(
        "wallet", "block_id AS mark"
    )
    watermarks = (
        marks(tracked_lines)
        .union(candidate_watermarks)
        .groupBy("wallet")
        .agg(F.max("mark").alias("mark"))
    )
    return (
        lookup(
            differences, watermarks, "wallet", spread_by="tx_hash", sized_like=wallets
        )
        .filter("action != 'insert' OR action = 'insert' AND block_id <= mark")
        .drop("mark", "is_ahead")
    )


def repair_history(inputs: Inputs) -> DataFrame:
    """Repair the history folder and return the applied changes.

    The repaired history is committed atomically as one new version. The change log is stored
    with it.
    """
    folder = inputs.history_folder
    lines = checkpoint(folder.lines())
    repairs = checkpoint(compute_repairs(inputs.ledger, inputs.required_wallets, lines))
    unchanged = lookup(
        parse_lines(lines),
        repairs.select(*_REPAIR_KEY),
        _REPAIR_KEY,
        "left_anti",
        spread_by="line_no",
    )
    corrected = repairs.filter("action != 'delete'").selectExpr(
        "*", "explode(sequence(1, outputs))"
    )
    changes = repairs.drop("outputs")
    folder.rewrite(unchanged.select(*lines.columns), corrected, changes)
    return changes
