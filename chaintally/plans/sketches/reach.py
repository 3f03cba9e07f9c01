"""Estimate distinct recipient counts using one HyperLogLog sketch per program and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.times import enclosing_periods
from chaintally.operators.months import with_month
from chaintally.operators.programs import get_program_addresses, program_tx_ids
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.tables import save_table

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def build_monthly_sketches(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Count outputs and sketch recipients per program and month, excluding its own addresses."""
    txs = with_month(program_tx_ids(ledger, watchlist).join(ledger.tx_times, "tx_id"))
    return (
        ledger.outputs.join(txs, "tx_id")
        .join(get_program_addresses(watchlist), ["program", "address"], "left_anti")
        .groupBy("program", "month_no")
        .agg(
            F.expr("count(*) AS outputs"),
            F.expr(f"hll_sketch_agg(xxhash64(address), {REGISTER_BITS}) AS sketch"),
        )
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up exact output counts and approximate distinct addresses by month, year and ``all``."""
    return (
        sketches.withColumn("period", F.explode(enclosing_periods("month_no")))
        .groupBy("program", "period")
        .agg(
            F.expr("sum(outputs) AS outputs"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS addresses"),
        )
    )


def save_reach(inputs: Inputs, output: str) -> DataFrame:
    """Save the monthly sketches and estimate reach for every period from the saved table."""
    sketches = build_monthly_sketches(inputs.ledger, inputs.watchlist)
    return reach_by_period(save_table(sketches, output, "reach_sketches"))
