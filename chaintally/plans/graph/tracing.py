"""Trace funds through the tx graph, forward from an airdrop and backward to a treasury's funding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.amounts import safe_divide
from chaintally.operators.forests import find_roots
from chaintally.operators.joins import lookup
from chaintally.operators.programs import (
    COIN_AIRDROP,
    get_distributed_outputs,
    get_program_outputs,
    program_tx_ids,
)
from chaintally.sources.ledger import OUTPOINT, Ledger
from chaintally.sources.scratch import checkpoint


def _build_spend_routes(ledger: Ledger) -> DataFrame:
    """Return each output with its ``share`` of the tx's value and its spending tx (``moves_to``).

    ``moves_to`` is null if the spending tx's outputs are missing or have no value.
    """
    destination_txs = ledger.outputs.filter("value > 0").selectExpr(
        "tx_id AS spent_by", "tx_id AS moves_to"
    )
    inputs = lookup(
        ledger.inputs,
        destination_txs.distinct(),
        "spent_by",
        "left",
        spread_by=OUTPOINT,
    )
    tx_value = F.sum("value").over(Window.partitionBy("tx_id"))
    return (
        ledger.outputs.withColumn("share", safe_divide("value", tx_value))
        .join(inputs, OUTPOINT, "left")
        .withColumn("unspent", F.isnull("spent_by"))
        .select("output_id", "tx_id", "address", "share", "unspent", "moves_to")
    )


def trace_forward(
    ledger: Ledger, watchlist: DataFrame, program: str = COIN_AIRDROP, spends: int = 4
) -> DataFrame:
    """Return the amount of a program's distributed coin at each address after ``spends`` hops.

    Each spend allocates an amount across the tx's outputs in proportion to their values. Amounts are
    aggregated per tx at every hop, so the cost does not grow with the number of paths.
    """
    if spends < 1:
        raise ValueError("trace at least one spend")
    seeds = get_distributed_outputs(ledger, watchlist, program).selectExpr(
        "output_id", "double(value) AS seed"
    )
    routes = checkpoint(
        _build_spend_routes(ledger).filter("share > 0").join(seeds, "output_id", "left")
    )
    edges = routes.filter("moves_to IS NOT NULL")

    def aggregate_inflows(outputs: DataFrame, amount_expr: str) -> DataFrame:
        per_tx = outputs.groupBy("moves_to").agg(F.expr(f"sum({amount_expr})"))
        return checkpoint(per_tx.toDF("tx_id", "arrived"))

    hops = [aggregate_inflows(edges.filter("seed > 0"), "seed")]
    while len(hops) < spends:
        hops.append(aggregate_inflows(edges.join(hops[-1], "tx_id"), "arrived * share"))

    # Outputs that forward funds retain only the last hop's inflow; terminal outputs retain all inflows.
    flagged_hops = (hop.withColumn("is_last", F.lit(hop is hops[-1])) for hop in hops)
    per_tx = (
        reduce(DataFrame.unionByName, flagged_hops)
        .groupBy("tx_id")
        .agg(
            F.expr("sum(arrived) AS ever"),
            F.expr("sum(if(is_last, arrived, 0)) AS lately"),
        )
    )
    retained_amount = F.expr(
        "if(moves_to IS NULL, seed + share * ever, share * lately)"
    )
    return (
        routes.join(per_tx, "tx_id", "left")
        .fillna(0, ["seed", "ever", "lately"])
        .withColumn("held", retained_amount)
        .filter("held > 0")
        .groupBy("address")
        .agg(
            F.expr("sum(held) AS traced"),
            F.expr("sum(if(unspent, held, 0)) AS traced_unspent"),
        )
    )


def trace_lineage(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return each program tx with its parent, root and depth in its chain of change outputs.

    The parent is the tx that created the highest-value program output the tx spends, with ties broken
    by the smallest tx id. A parent must have a smaller id than its child, which prevents cycles.
    """
    txs = program_tx_ids(ledger, watchlist).withColumnRenamed("tx_id", "node")
    parents = (
        get_program_outputs(ledger, watchlist)
        .join(ledger.inputs, OUTPOINT)
        .filter("tx_id < spent_by")
        .groupBy(F.expr("spent_by AS node"), "program")
        .agg(F.expr("min(struct(-value, tx_id)).tx_id AS parent"))
        .join(txs, ["node", "program"], "left_semi")
    )
    return txs.join(
        find_roots(parents, ["program"]), ["node", "program"], "left"
    ).selectExpr(
        "program",
        "node AS tx_id",
        "parent AS parent_tx_id",
        "coalesce(root, node) AS root_tx_id",
        "coalesce(depth, 0) AS depth",
    )
