"""Transactions and coin flows of program treasuries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE
from chaintally.operators import flows
from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.programs import get_program_outputs
from chaintally.plans.accounting.coin import turnover_aggregates
from chaintally.sources.ledger import Ledger


def build_program_tx_index(
    ledger: Ledger, watchlist: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return every tx that pays a program, with the output that determines its role.

    The output whose role has the lowest priority value is selected, with roles that have no rule
    sorted last. Ties are broken by role name and then output index, both ascending.
    """
    preferred_roles = (
        watchlist.join(rules, ["program", "role"], "left")
        .groupBy("program", "address")
        .agg(
            F.expr(
                "min(struct(priority IS NULL AS unruled, priority, role)) AS standing"
            )
        )
    )
    program_txs = (
        ledger.outputs.join(
            broadcast_config_table(preferred_roles, sized_like=watchlist), "address"
        )
        .groupBy("tx_id", "program")
        .agg(
            F.expr("min(struct(standing, out_index, address)) AS winner"),
            F.expr("count(*) AS watched_outputs"),
            F.expr(f"CAST(sum(value) AS {BASE_UNITS_TYPE}) AS watched_value"),
        )
    )
    return ledger.with_time(program_txs).select(
        "program",
        "txid",
        "tx_time",
        "winner.standing.role",
        "winner.address",
        "winner.out_index",
        "watched_outputs",
        "watched_value",
    )


def compute_daily_flows(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Compute coin inflow and outflow per program and active day. Internal transfers net out."""
    tx_flows = flows.aggregate_coin_flows(
        flows.build_legs(ledger, get_program_outputs(ledger, watchlist)), "program"
    )
    grouped_by_day = ledger.with_time(tx_flows).groupBy(
        "program", F.expr("date(tx_time) AS day")
    )
    cumulative_window = Window.partitionBy("program").orderBy("day")
    return grouped_by_day.agg(*turnover_aggregates()).withColumn(
        "closing_balance", F.expr("sum(inflow - outflow)").over(cumulative_window)
    )
