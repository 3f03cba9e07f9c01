"""Audits of airdrop schedules and recipient eligibility.

A *distribution* is a tx funded only by a program that pays an address outside that program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE
from chaintally.functions.times import format_month
from chaintally.operators.flows import build_legs
from chaintally.operators.joins import broadcast_config_table, lookup
from chaintally.operators.months import fill_missing_months, with_month
from chaintally.operators.programs import (
    COIN_AIRDROP,
    TOKEN_AIRDROP,
    get_distributed_outputs,
    flag_listed,
    only,
    get_rule,
)
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint


def _get_dated_distributions(
    ledger: Ledger, watchlist: DataFrame, program: str
) -> DataFrame:
    return with_month(
        ledger.with_time(get_distributed_outputs(ledger, watchlist, program))
    )


def check_schedule(
    ledger: Ledger, watchlist: DataFrame, program: str = COIN_AIRDROP, due_day: int = 15
) -> DataFrame:
    """Label each month from the first to the last distribution as on time, off day or missing."""
    monthly_stats = (
        _get_dated_distributions(ledger, watchlist, program)
        .groupBy("month_no")
        .agg(
            F.expr("count(DISTINCT tx_id) AS txs"),
            F.expr("count(DISTINCT address) AS recipients"),
            F.expr(f"CAST(sum(value) AS {BASE_UNITS_TYPE}) AS total"),
            F.expr("min(tx_time) AS first_time"),
            F.expr("max(tx_time) AS last_time"),
            F.expr(
                f"if(bool_and(day(tx_time) = {due_day}), 'on_time', 'off_day') AS status"
            ),
        )
    )
    value_cols = monthly_stats.drop("month_no").columns
    all_months = (
        fill_missing_months(monthly_stats, [], value_cols)
        .fillna(0)
        .fillna({"status": "missing"})
    )
    return all_months.select(format_month("month_no").alias("month"), *value_cols)


def _get_badge_outputs(ledger: Ledger, rule: DataFrame) -> DataFrame:
    """Return ``address, badges, made_at, spent_at`` for outputs holding the rule's collection."""
    policy = broadcast_config_table(rule.selectExpr("holder_policy AS policy"))
    collection_assets = ledger.assets.join(policy, "policy", "left_semi").select(
        "ident"
    )
    badge_counts = (
        lookup(
            ledger.tokens,
            collection_assets,
            "ident",
            "left_semi",
            spread_by="output_id",
        )
        .groupBy("output_id")
        .agg(F.expr("sum(quantity) AS badges"))
        .filter("badges > 0")
    )
    return (
        build_legs(ledger, ledger.outputs.join(badge_counts, "output_id"))
        .join(ledger.tx_times, "tx_id")
        .groupBy("output_id", "address", "badges")
        .agg(
            F.expr("min(if(is_spend, NULL, tx_time)) AS made_at"),
            F.expr("min(if(is_spend, tx_time, NULL)) AS spent_at"),
        )
    )


def check_eligibility(
    ledger: Ledger, watchlist: DataFrame, rules: DataFrame, program: str = TOKEN_AIRDROP
) -> DataFrame:
    """Compare badges held at each month's first distribution to payments received, per address."""
    monthly_payments = checkpoint(
        _get_dated_distributions(ledger, watchlist, program)
        .groupBy("month_no", "address")
        .agg(
            F.expr("count(DISTINCT tx_id) AS payments"), F.expr("min(tx_time) AS began")
        )
    )
    # The array has only one entry per month, so each badge output can be checked against all of it.
    start_times = monthly_payments.groupBy("month_no").agg(
        F.expr("min(began) AS began")
    )
    calendar = start_times.selectExpr("collect_list(struct(month_no, began))").scalar()
    was_held = "start -> made_at < start.began AND (spent_at IS NULL OR spent_at >= start.began)"
    badge_outputs = _get_badge_outputs(ledger, get_rule(rules, program, "coin"))
    holdings = (
        flag_listed(badge_outputs, only(watchlist, program))
        .filter("NOT listed")
        .withColumn("calendar", calendar)
        .selectExpr("address", "badges", f"inline(filter(calendar, {was_held}))")
    )
    comparison = (
        holdings.unionByName(monthly_payments, allowMissingColumns=True)
        .groupBy(format_month("month_no").alias("month"), "address")
        .agg(F.expr("sum(badges) AS badges"), F.expr("sum(payments) AS payments"))
    )
    return comparison.fillna(0).selectExpr(
        "*",
        """CASE WHEN badges = 0 THEN 'paid_non_holder'
                WHEN payments = 0 THEN 'unpaid_holder'
                ELSE 'paid_holder' END AS status""",
    )
