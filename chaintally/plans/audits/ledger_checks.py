"""Integrity and reconciliation checks for the ledger snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE
from chaintally.functions.text import to_lower_hex
from chaintally.operators.flows import unspent
from chaintally.operators.joins import lookup
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import OUTPOINT, Ledger
from chaintally.sources.tables import save_table

# Key columns that identify a quarantined row, by source table.
_PRIMARY_KEYS = {
    "chain_block": ["block_id"],
    "tx": ["tx_id"],
    "tx_out": ["output_id"],
    "tx_in": OUTPOINT,
    "ma_tx_out": ["output_id", "ident"],
    "ma_tx_mint": ["mint_id"],
}


def _find_out_of_order_blocks(ledger: Ledger) -> DataFrame:
    previous_block = {"previous": F.struct("block_id", "tx_time")}
    blocks = with_running_aggregates(
        ledger.blocks, [], ["block_id"], maxima=previous_block, inclusive=False
    )
    return blocks.filter("tx_time < previous.tx_time")


def _find_spends_before_creation(ledger: Ledger) -> DataFrame:
    creating_txs = ledger.txs.selectExpr("tx_id", "block_id AS made_in")
    spending_txs = ledger.txs.selectExpr("tx_id AS spent_by", "block_id AS spent_in")
    return (
        ledger.inputs.join(creating_txs, "tx_id")
        .join(spending_txs, "spent_by")
        .filter("spent_in < made_in")
    )


def _find_violations(ledger: Ledger) -> dict[str, dict[str, DataFrame]]:
    """Return the rows that fail each check, keyed by table name and then check name."""

    def find_unknown_assets(df: DataFrame, id_col: str) -> DataFrame:
        return lookup(
            df, ledger.assets.select("ident"), "ident", "left_anti", spread_by=id_col
        )

    spending_txs = ledger.txs.selectExpr("tx_id AS spent_by")
    return {
        "chain_block": {"block_order": _find_out_of_order_blocks(ledger)},
        "tx": {"tx_block": ledger.txs.join(ledger.blocks, "block_id", "left_anti")},
        "tx_out": {"output_tx": ledger.outputs.join(ledger.txs, "tx_id", "left_anti")},
        "tx_in": {
            "input_tx": ledger.inputs.join(spending_txs, "spent_by", "left_anti"),
            "input_output": ledger.inputs.join(ledger.outputs, OUTPOINT, "left_anti"),
            "spend_order": _find_spends_before_creation(ledger),
        },
        "ma_tx_out": {
            "token_output": ledger.tokens.join(
                ledger.outputs, "output_id", "left_anti"
            ),
            "token_asset": find_unknown_assets(ledger.tokens, "output_id"),
        },
        "ma_tx_mint": {"mint_asset": find_unknown_assets(ledger.mints, "mint_id")},
    }


def audit_integrity(inputs: Inputs, output: str) -> DataFrame:
    """Count referential integrity and chain ordering violations, and quarantine their row keys.

    Violations do not fail the job: a snapshot taken while the chain is growing always has a few.
    """
    ledger = inputs.ledger
    violation_keys, row_counts = [], []
    for table, checks in _find_violations(ledger).items():
        row_key = F.to_json(F.struct(*_PRIMARY_KEYS[table])).alias("row_key")
        for check_name, violations in checks.items():
            violation_keys.append(
                violations.select(F.lit(check_name).alias("check_name"), row_key)
            )
        row_count = ledger.table(table).selectExpr("count(*) AS rows_checked")
        row_counts.append(
            row_count.withColumn("check_name", F.explode(F.lit(list(checks))))
        )
    quarantine = save_table(
        reduce(DataFrame.unionByName, violation_keys), output, "quarantined_ledger_rows"
    )
    violation_counts = quarantine.groupBy("check_name").agg(
        F.expr("count(*) AS violations")
    )
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(violation_counts, "check_name", "left")
        .fillna(0)
    )


def find_unbalanced_txs(ledger: Ledger) -> DataFrame:
    """Return txs whose inputs do not equal outputs plus fee, with the most likely ``reason``."""
    input_values = ledger.inputs.join(ledger.outputs, OUTPOINT, "left").selectExpr(
        "spent_by AS tx_id", "value", "true AS is_input"
    )
    output_values = ledger.outputs.selectExpr("tx_id", "value", "false AS is_input")
    tx_totals = (
        input_values.unionByName(output_values)
        .groupBy("tx_id")
        .agg(
            F.expr(
                f"CAST(sum(if(is_input, value, 0)) AS {BASE_UNITS_TYPE}) AS input_value"
            ),
            F.expr(
                f"CAST(sum(if(is_input, 0, value)) AS {BASE_UNITS_TYPE}) AS output_value"
            ),
            F.expr("count_if(is_input) AS inputs"),
            F.expr("count_if(value IS NULL) AS missing_inputs"),
        )
    )
    txs = (
        ledger.txs.join(tx_totals, "tx_id", "left")
        .fillna(0)
        .withColumn("difference", F.expr("input_value - output_value - fee"))
        .withColumn("txid", to_lower_hex("hash"))
    )
    return txs.filter("difference != 0 OR missing_inputs > 0").selectExpr(
        "txid",
        "input_value",
        "output_value",
        "missing_inputs",
        "difference",
        """CASE WHEN inputs = 0 THEN 'no_inputs'
                WHEN missing_inputs > 0 THEN 'missing_input'
                WHEN difference > 0 THEN 'surplus'
                ELSE 'shortfall' END AS reason""",
    )


def reconcile_token_supply(ledger: Ledger) -> DataFrame:
    """Reconcile each token's minted and burned supply with unspent outputs, and count holders."""
    positions = (
        ledger.tokens.join(unspent(ledger, ledger.outputs), "output_id", "left")
        .groupBy("ident", "address")
        .agg(F.expr("sum(if(address IS NULL, 0, quantity)) AS position"))
        .drop("address")
    )
    entries = positions.unionByName(
        ledger.mints.select("ident", "quantity"), allowMissingColumns=True
    ).unionByName(
        ledger.assets.selectExpr("ident", "true AS known"), allowMissingColumns=True
    )
    supply = entries.groupBy("ident").agg(
        F.expr("count(known) > 0 AS known"),
        F.expr(f"CAST(sum(greatest(quantity, 0)) AS {BASE_UNITS_TYPE}) AS minted"),
        F.expr(f"CAST(sum(greatest(-quantity, 0)) AS {BASE_UNITS_TYPE}) AS burned"),
        F.expr("sum(coalesce(position, 0)) AS held"),
        F.expr("count_if(position > 0) AS holders"),
    )
    return supply.selectExpr("*", "minted - burned - held AS difference")
