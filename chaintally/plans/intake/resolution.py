"""Materialize the ledger's most expensive join, inputs to the outputs they spend, for reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintally.operators.tokens import with_token_summary
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import OUTPOINT, Ledger
from chaintally.sources.tables import save_table


def resolved_inputs(ledger: Ledger) -> DataFrame:
    """Return every input with its output's address, value and token count, or nulls if unmatched.

    The outpoint join runs first because it needs no shuffle on a bucketed snapshot.
    """
    resolved = ledger.inputs.join(ledger.outputs, OUTPOINT, "left")
    # Unmatched inputs fall back to their tx_id as the join key, to avoid skew on null keys.
    keyed = resolved.withColumnRenamed("output_id", "found_id")
    keyed = keyed.selectExpr("*", "coalesce(found_id, tx_id) AS output_id")
    return with_token_summary(ledger, keyed).selectExpr(
        "tx_id AS source_tx_id",
        "out_index AS source_index",
        "spent_by AS spending_tx_id",
        "found_id AS output_id",
        "address",
        "value",
        "if(found_id IS NULL, NULL, coalesce(token_rows, 0)) AS token_rows",
    )


def save_resolved_inputs(inputs: Inputs, output: str) -> DataFrame:
    """Write the resolved inputs as a table."""
    return save_table(resolved_inputs(inputs.ledger), output, "resolved_inputs")
