"""Coin flows, balances and statements. Amounts are base units unless a column says otherwise."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE, safe_divide, to_whole_coins
from chaintally.functions.text import to_lower_hex
from chaintally.functions.times import format_month
from chaintally.operators import flows
from chaintally.operators.months import (
    fill_missing_months,
    last_ledger_month,
    with_month,
)
from chaintally.operators.programs import flag_program_txs, watched_outputs
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.csv_files import save_report
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import OUTPOINT, Ledger


def turnover_aggregates() -> list[Column]:
    """Return ``txs``, ``inflow`` and ``outflow`` aggregates for rows with a ``net`` per tx."""
    return [
        F.expr("count(*) AS txs"),
        F.expr("sum(greatest(net, 0)) AS inflow"),
        F.expr("sum(greatest(-net, 0)) AS outflow"),
    ]


def net_coin_by_address(ledger: Ledger) -> DataFrame:
    """Return coin received, spent and net (in whole coins) per address and tx."""
    tx_flows = flows.aggregate_coin_flows(flows.build_all_legs(ledger), "address")
    return tx_flows.select(
        "address",
        "tx_id",
        "received",
        "spent",
        to_whole_coins("net").alias("ada_amount"),
    )


def compute_balances_as_of(
    ledger: Ledger, wallets: DataFrame, cut: datetime
) -> DataFrame:
    """Return each wallet's balance and oldest unspent output time as of just before ``cut``."""
    prior_txs = ledger.during(until=cut).tx_times
    spent_outpoints = ledger.inputs.join(
        prior_txs.selectExpr("tx_id AS spent_by"), "spent_by", "left_semi"
    )
    balances = (
        flows.wallet_outputs(ledger, wallets)
        .join(spent_outpoints, OUTPOINT, "left_anti")
        .join(prior_txs, "tx_id")
        .groupBy("wallet")
        .agg(
            F.expr("count(*) AS held_outputs"),
            F.expr(f"CAST(sum(value) AS {BASE_UNITS_TYPE}) AS balance"),
            F.expr("min(tx_time) AS oldest_time"),
        )
    )
    return wallets.join(balances, "wallet", "left").fillna(0)


def write_balances(inputs: Inputs, output: str, cut: datetime) -> DataFrame:
    """Write every wallet's balance just before ``cut`` as CSV."""
    report_df = compute_balances_as_of(inputs.ledger, inputs.required_wallets, cut)
    return save_report(report_df, output, "balances", ["wallet"])


def statements(ledger: Ledger, wallets: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each wallet's txs in chain order, with the programs involved and a running balance."""
    programs = (
        watched_outputs(ledger, watchlist)
        .groupBy("tx_id")
        .agg(F.expr("array_join(sort_array(collect_set(program)), ',') AS programs"))
    )
    tx_flows = flows.compute_wallet_flows(ledger, wallets)
    entries = ledger.with_time_in_bulk(tx_flows.join(programs, "tx_id", "left"))
    numbered_entries = with_running_aggregates(
        entries.selectExpr(
            "wallet", "tx_time", "tx_id", "unhex(txid) AS hash", "net", "programs"
        ),
        ["wallet"],
        ["tx_time", "tx_id"],
        sums={"position": F.lit(1), "balance": F.col("net")},
    ).withColumn("txid", to_lower_hex("hash"))
    return numbered_entries.select(
        "wallet", "position", "txid", "tx_time", "net", "balance", "programs"
    )


def write_statements(inputs: Inputs, output: str) -> DataFrame:
    """Write all statements as CSV, sorted by wallet and position."""
    report_df = statements(inputs.ledger, inputs.required_wallets, inputs.watchlist)
    return save_report(
        report_df, output, "statements", ["wallet", "position"], sliced=True
    )


def compute_monthly_balances(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return inflow, outflow and closing balance from a wallet's first month to the ledger's last."""
    wallet_months = with_month(flows.wallet_txs(ledger, wallets)).groupBy(
        "wallet", "month_no"
    )
    running_window = Window.partitionBy("wallet").orderBy("month_no")
    balances = wallet_months.agg(*turnover_aggregates()).withColumn(
        "closing_balance", F.expr("sum(inflow - outflow)").over(running_window)
    )
    turnover_columns = ["txs", "inflow", "outflow"]
    filled_df = fill_missing_months(
        balances, ["wallet"], turnover_columns, last_ledger_month(ledger)
    ).fillna(0)
    return filled_df.select(
        "wallet",
        format_month("month_no").alias("month"),
        *turnover_columns,
        "closing_balance",
    )


def compute_yearly_yield(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return each wallet's yearly coin rewards relative to its mean end-of-day balance that year.

    A tx's net stays in the balance for every remaining day of its year, so the mean is computed
    from one weighted sum and the opening balance, without generating a row per day.
    """
    tx_flows = flows.compute_wallet_flows(ledger, wallets)
    yearly_totals = (
        ledger.with_time_in_bulk(flag_program_txs(tx_flows, ledger, watchlist))
        .withColumn("year", F.year("tx_time"))
        .groupBy("wallet", "year")
        .agg(
            F.expr("sum(if(in_program AND net > 0, net, 0)) AS rewards"),
            F.expr("sum(net) AS change"),
            F.expr(
                "sum(net * datediff(make_date(year + 1, 1, 1), date(tx_time))) AS added_days"
            ),
        )
    )
    year_window = Window.partitionBy("wallet").orderBy("year")
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    yearly_balances = yearly_totals.withColumns(
        {
            "opening": F.sum("change").over(preceding_window),
            "days": F.expr("dayofyear(make_date(year, 12, 31))"),
        }
    )
    mean_balance = safe_divide(
        F.expr("coalesce(opening, 0) * days + added_days"), "days"
    )
    reward_years = yearly_balances.filter("rewards > 0").withColumn(
        "mean_balance", mean_balance
    )
    return reward_years.selectExpr(
        "wallet",
        "year",
        "rewards",
        "mean_balance",
        "if(mean_balance > 0, rewards / mean_balance, NULL) AS reward_rate",
    )


def compute_monthly_fees(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the fees each wallet paid per month, and the portion spent on program txs.

    A tx's fee is allocated to its funding addresses in proportion to their input value.
    """
    funders = (
        flows.spends(ledger, flows.tag_wallet_outputs(ledger.outputs, wallets))
        .groupBy("tx_id", "wallet")
        .agg(F.expr("sum(value) AS put_in"))
        .withColumn("all_put_in", F.sum("put_in").over(Window.partitionBy("tx_id")))
        .filter("wallet IS NOT NULL")
    )
    funders_with_month = with_month(
        ledger.with_time(flag_program_txs(funders, ledger, watchlist))
    )
    fee_share = F.coalesce(
        F.col("fee") * safe_divide("put_in", "all_put_in"), F.lit(0.0)
    )
    return (
        funders_with_month.withColumn("share", fee_share)
        .groupBy("wallet", format_month("month_no").alias("month"))
        .agg(
            F.expr("count(*) AS txs"),
            F.expr("sum(share) AS fees"),
            F.expr("count_if(in_program) AS program_txs"),
            F.expr("sum(if(in_program, share, 0)) AS program_fees"),
        )
    )
