"""Measures of a program tx's value to a wallet.

The *classic* measures match those reported by single-wallet trackers. They are preserved for
consistency with previously filed reports, but only ``net`` is suitable for accounting:

``net``
    Coin received minus coin spent, including any fee paid by the wallet.
``weighted_net``
    Like ``net``, except that an output with tokens is counted once per token.
``token_net``
    Quantity received minus quantity spent, summed across all tokens.
``largest_token``
    The largest single quantity received of any token, even one that the wallet already held.

The *exact* measure ``reward_net`` is the net quantity of the program's reward token only.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.flows import aggregate_coin_flows, get_wallet_legs_for_txs
from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.tokens import prune_tokens_for_outputs, with_token_summary
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import written

_TOKEN_MEASURES = {
    "weighted_net": "sum(if(is_spend, -value, value) * int(coalesce(token_rows, 1)))",
    "token_net": "coalesce(sum(if(is_spend, -token_total, token_total)), 0)",
    "largest_token": "coalesce(max(if(is_spend, NULL, token_max)), 0)",
}


def compute_classic_measures(
    ledger: Ledger,
    legs: DataFrame,
    *group_keys: str,
    wanted: Collection[str] = _TOKEN_MEASURES,
) -> DataFrame:
    """Aggregate coin flows and the token measures in ``wanted`` by tx and ``group_keys``.

    Only the token tables required by those measures are read.
    """
    if wanted:
        legs = with_token_summary(ledger, legs, largest="largest_token" in wanted)
    return aggregate_coin_flows(
        legs, *group_keys, **{name: _TOKEN_MEASURES[name] for name in wanted}
    )


def compute_classic_measures_for_txs(
    ledger: Ledger,
    wallets: DataFrame,
    txs: DataFrame,
    wanted: Collection[str] = _TOKEN_MEASURES,
) -> DataFrame:
    """Apply :func:`compute_classic_measures` per wallet and row of a materialized tx table."""
    legs = get_wallet_legs_for_txs(ledger, wallets, txs)
    if wanted:
        ledger, legs = prune_tokens_for_outputs(ledger, legs)
    return compute_classic_measures(
        ledger, legs, "wallet", *txs.drop("tx_id").columns, wanted=wanted
    )


def compute_exact_measures(
    ledger: Ledger, wallets: DataFrame, matched_txs: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute coin flows, ``weighted_net`` and ``reward_net`` per wallet, tx, program and role.

    ``reward_net`` is in base units of the rule's ``asset_ident``, or 0 without a rule or asset.
    """
    ledger, legs = prune_tokens_for_outputs(
        ledger, get_wallet_legs_for_txs(ledger, wallets, written(matched_txs))
    )
    reward_assets = broadcast_config_table(
        rules.selectExpr("program", "role", "asset_ident AS ident")
    )
    reward_tokens = ledger.tokens.join(reward_assets, "ident").groupBy("output_id")
    rewards = reward_tokens.agg(
        F.expr("collect_list(struct(program, role, quantity)) AS rewards")
    )
    # Both joins use output_id as the only join key, so the legs are shuffled only once.
    legs = with_token_summary(ledger, legs).join(rewards, "output_id", "left")
    matching_rewards_sql = (
        "filter(rewards, reward -> reward.program = program AND reward.role = role)"
    )
    return aggregate_coin_flows(
        legs.withColumn(
            "quantity", F.expr(f"explode_outer({matching_rewards_sql}.quantity)")
        ),
        "wallet",
        "program",
        "role",
        weighted_net=_TOKEN_MEASURES["weighted_net"],
        reward_net="coalesce(sum(if(is_spend, -quantity, quantity)), 0)",
    )
