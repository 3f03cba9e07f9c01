"""Audits of reported rewards.

``payouts`` arguments expect the output of :func:`chaintally.operators.programs.payouts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.times import format_month
from chaintally.operators import flows
from chaintally.operators.joins import lookup
from chaintally.operators.months import with_month
from chaintally.operators.programs import STAKING, get_program_outputs
from chaintally.operators.running import with_running_aggregates
from chaintally.plans.rewards.classic import match_classic_txs
from chaintally.sources.ledger import OUTPOINT, Ledger
from chaintally.sources.scratch import checkpoint, written


def check_funding(
    ledger: Ledger, watchlist: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Check whether each payout was funded by the program's own coin or by a third party."""
    program_legs = flows.build_legs(ledger, get_program_outputs(ledger, watchlist))
    program_flows = flows.aggregate_coin_flows(program_legs, "program").selectExpr(
        "tx_id",
        "program",
        "spent AS program_spent",
        "received AS program_received",
        "-net AS gave",
    )
    unresolved_inputs = ledger.inputs.join(ledger.outputs, OUTPOINT, "left_anti")
    incomplete_txs = unresolved_inputs.selectExpr(
        "spent_by AS tx_id", "true AS lacks_input"
    ).distinct()
    payout_funding = payouts.join(program_flows, ["tx_id", "program"]).join(
        incomplete_txs, "tx_id", "left"
    )
    return payout_funding.selectExpr(
        "wallet",
        "program",
        "txid",
        "amount",
        "program_spent",
        "program_received",
        """CASE WHEN gave >= amount THEN 'funded'
                WHEN lacks_input THEN 'unknown'
                WHEN gave > 0 THEN 'partly_funded'
                ELSE 'third_party' END AS verdict""",
    )


def find_outliers(
    payouts: DataFrame, factor: int = 10, min_payouts: int = 5
) -> DataFrame:
    """Return payouts above ``median * factor`` or below ``median / factor``.

    The exact median per wallet and program is taken from the middle rows of a distributed
    ranking, so no single task has to hold all of a wallet's amounts.
    """
    group_cols = ["wallet", "program"]
    amounts = payouts.select(*group_cols, "txid", "amount")
    ranked = checkpoint(
        with_running_aggregates(
            amounts, group_cols, ["amount", "txid"], sums={"place": F.lit(1)}
        )
        .withColumnRenamed("place_total", "payouts")
        .filter(f"payouts >= {min_payouts}")
    )
    medians = (
        ranked.filter("2 * place BETWEEN payouts AND payouts + 2")
        .groupBy(*group_cols)
        .agg(F.expr("min(amount) + max(amount) AS twice_median"))
    )
    classified = lookup(ranked, medians, group_cols, spread_by="txid").selectExpr(
        *group_cols,
        "txid",
        "amount",
        "double(twice_median) / 2 AS median",
        "2 * double(amount) / twice_median AS ratio",
        "payouts",
        f"""CASE WHEN 2 * amount > {factor} * twice_median THEN 'high'
                 WHEN {2 * factor} * amount < twice_median THEN 'low' END AS direction""",
    )
    return classified.filter("direction IS NOT NULL")


def draw_audit_sample(payouts: DataFrame, per_month: int = 10) -> DataFrame:
    """Sample payouts stratified by program and month; each row represents ``weight`` payouts.

    Payouts are selected in order of a hash of their txid and wallet, so the sample is reproducible.
    """
    strata_cols = ["program", "month_no"]
    population = checkpoint(
        with_month(payouts).select(*strata_cols, "wallet", "txid", "amount")
    )
    hash_window = Window.partitionBy(*strata_cols).orderBy(
        F.expr("sha2(txid || ':' || wallet, 256)")
    )
    sampled = population.withColumn("draw", F.row_number().over(hash_window)).filter(
        f"draw <= {per_month}"
    )
    return sampled.join(population.groupBy(*strata_cols).count(), strata_cols).select(
        "program",
        "wallet",
        "txid",
        format_month("month_no").alias("month"),
        "amount",
        F.expr(f"count / least(count, {per_month}) AS weight"),
    )


def match_claims_to_votes(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Match staking token claims to the wallet's last prior vote; token rewards require voting."""
    staking_txs = written(match_classic_txs(ledger, watchlist, STAKING).drop("program"))
    legs = flows.get_wallet_legs_for_txs(ledger, wallets, staking_txs)
    claims_and_votes = flows.aggregate_coin_flows(legs, "wallet", "role").filter(
        "role = 'token' OR net < 0"
    )
    events = ledger.with_time(claims_and_votes).selectExpr(
        "wallet", "tx_time", "tx_id", "txid", "role = 'token' AS is_claim"
    )
    # A running count of prior claims gives a claim and its preceding votes the same cycle number.
    events_with_cycle = with_running_aggregates(
        events,
        ["wallet"],
        ["tx_time", "tx_id"],
        sums={"cycle": F.expr("int(is_claim)")},
        maxima={
            "last_vote": F.expr("if(is_claim, NULL, struct(tx_time, tx_id, txid))")
        },
        inclusive=False,
    )
    claims = events_with_cycle.groupBy("wallet", "cycle").agg(
        F.expr("max(if(is_claim, struct(txid, tx_time, last_vote), NULL)) AS claim"),
        F.expr("count_if(NOT is_claim) AS votes_since_claim"),
    )
    return claims.filter("claim IS NOT NULL").selectExpr(
        "wallet",
        "claim.txid AS txid",
        "claim.tx_time AS tx_time",
        "claim.last_vote.txid AS vote_txid",
        "claim.last_vote.tx_time AS vote_time",
        "votes_since_claim",
        """CASE WHEN votes_since_claim > 0 THEN 'voted'
                WHEN claim.last_vote IS NULL THEN 'never_voted'
                ELSE 'no_new_vote' END AS status""",
    )
