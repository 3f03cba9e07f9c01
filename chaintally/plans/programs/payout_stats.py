"""Payout statistics: totals, top earners, holding times and gaps.

These functions take the output of :func:`chaintally.operators.programs.payouts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE, safe_divide
from chaintally.functions.times import enclosing_periods, format_month
from chaintally.operators import flows
from chaintally.operators.months import with_month
from chaintally.operators.programs import get_program_addresses
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint


def totals_by_period(payouts: DataFrame) -> DataFrame:
    """Aggregate payouts, txs, wallets and amounts per program by month, year and ``all``.

    Each tx belongs to one month, so every metric except the distinct wallet count rolls up from
    monthly values. Payouts are pre-aggregated per program by (month, tx) and by (month, wallet).
    """
    month_keys = ["program", "month_no"]
    pre_aggregated = (
        with_month(payouts)
        .groupingSets(
            [[*month_keys, "tx_id"], [*month_keys, "wallet"]],
            *month_keys,
            "tx_id",
            "wallet",
        )
        .agg(
            F.expr("count(*) AS payouts"),
            F.expr("sum(amount) AS total"),
            F.expr("max(amount) AS largest"),
        )
    )
    return (
        pre_aggregated.withColumn("period", F.explode(enclosing_periods("month_no")))
        .groupBy("program", "period")
        .agg(
            F.expr("sum(if(wallet IS NULL, payouts, 0)) AS payouts"),
            F.expr("count(tx_id) AS txs"),
            F.expr("count(DISTINCT wallet) AS wallets"),
            F.expr("sum(if(wallet IS NULL, total, 0)) AS total"),
            F.expr("max(largest) AS largest"),
        )
    )


def find_top_earners(
    payouts: DataFrame, watchlist: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each program's top earners and their payout shares, excluding its own addresses."""
    program_wallets = get_program_addresses(watchlist).withColumnRenamed(
        "address", "wallet"
    )
    wallet_totals = checkpoint(
        payouts.groupBy("program", "wallet")
        .agg(F.expr("count(*) AS payouts"), F.expr("sum(amount) AS total"))
        .join(program_wallets, ["program", "wallet"], "left_anti")
    )
    rank_window = Window.partitionBy("program").orderBy(F.desc("total"), "wallet")
    return (
        wallet_totals.withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {top_n}")
        .join(
            wallet_totals.groupBy("program").agg(F.expr("sum(total) AS paid_out")),
            "program",
        )
        .select(
            "program",
            "position",
            "wallet",
            "payouts",
            "total",
            safe_divide("total", "paid_out").alias("share"),
            safe_divide(F.sum("total").over(rank_window), "paid_out").alias(
                "running_share"
            ),
        )
    )


def compute_holding_times(
    ledger: Ledger, wallets: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Bucket each program's payout outputs by holding time: day, week, month, longer or unspent."""
    outputs = flows.wallet_outputs(ledger, wallets)
    payout_outputs = flows.with_spender(
        ledger, outputs.join(payouts, ["tx_id", "wallet"])
    )
    # Unspent outputs use their own tx as the join key to avoid skew on null keys.
    with_spend_times = payout_outputs.withColumn(
        "last_tx", F.coalesce("spent_by", "tx_id")
    ).join(ledger.tx_times.toDF("last_tx", "spent_at"), "last_tx", "left")
    bucket_sql = """CASE WHEN spent_by IS NULL OR spent_at IS NULL THEN 'unspent'
                     WHEN spent_at - tx_time < INTERVAL 1 DAY THEN 'day'
                     WHEN spent_at - tx_time < INTERVAL 7 DAY THEN 'week'
                     WHEN spent_at - tx_time < INTERVAL 30 DAY THEN 'month'
                     ELSE 'longer' END AS bucket"""
    bucket_totals = with_spend_times.groupBy("program", F.expr(bucket_sql)).agg(
        F.expr("count(*) AS outputs"),
        F.expr(f"CAST(sum(value) AS {BASE_UNITS_TYPE}) AS value"),
    )
    total_outputs = F.sum("outputs").over(Window.partitionBy("program"))
    return bucket_totals.withColumn("share", safe_divide("outputs", total_outputs))


def compute_monthly_totals(payouts: DataFrame) -> DataFrame:
    """Return ``wallet, month_no, total`` for each month in which a wallet received a payout."""
    return (
        with_month(payouts)
        .groupBy("wallet", "month_no")
        .agg(F.expr("sum(amount) AS total"))
    )


def find_payout_gaps(payouts: DataFrame) -> DataFrame:
    """Find gaps of one or more months between each wallet's successive payout months."""
    month_window = Window.partitionBy("wallet").orderBy("month_no")
    monthly_totals = compute_monthly_totals(payouts).withColumns(
        {
            "next_paid": F.lead("month_no").over(month_window),
            "amount_after": F.lead("total").over(month_window),
        }
    )
    return monthly_totals.filter("next_paid > month_no + 1").select(
        "wallet",
        format_month(F.expr("month_no + 1")).alias("first_month"),
        format_month(F.expr("next_paid - 1")).alias("last_month"),
        F.expr("next_paid - month_no - 1 AS months"),
        F.expr("total AS amount_before"),
        "amount_after",
    )
