"""Infer a program's watchlist entries and rules from its txs.

One known program address is enough as a seed. Each proposal has three parts:

* **Addresses.** Unlisted addresses that recur in the program's txs, fund them and receive change.
* **Role and token.** Inferred from each address's net outflows in the txs it funds.
* **Measure.** Whether those outflows are coin, a token or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators import flows
from chaintally.operators.address_book import AddressIndex
from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.programs import get_program_addresses, program_tx_ids
from chaintally.operators.tokens import prune_tokens_for_outputs, get_token_names
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, written

# To be proposed, an unlisted address must be paid in at least MIN_TX_SHARE of a program's txs and
# act as a treasury in at least MIN_FUNDED_PAYOUTS: it funds the tx and receives change while
# another unlisted address has a net inflow. This excludes batch payout recipients, which recur but
# fund nothing, and claimants, whose txs give no other unlisted address a net inflow.
MIN_TX_SHARE = 0.05
MIN_FUNDED_PAYOUTS = 8

# Coin or a token is a payout asset if an address sends it in at least this share of its paying txs.
USUAL_SHARE = 0.5


def _explode_by_asset(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Expand each output or leg into one coin row (null ``ident``) and one row per token."""
    coin_rows = outputs.withColumn("ident", F.lit(None).cast("bigint"))
    token_rows = outputs.drop("value").join(
        ledger.tokens.withColumnRenamed("quantity", "value"), "output_id"
    )
    return coin_rows.unionByName(token_rows)


def _compute_unlisted_net_flows(
    ledger: Ledger, address_index: AddressIndex, watchlist: DataFrame, txs: DataFrame
) -> DataFrame:
    """Compute net flows per tx, program, asset and address ``code`` not listed for that program.

    ``txs`` is a materialized table of program txs.
    """
    listed_codes = address_index.entries.join(
        get_program_addresses(watchlist), "address"
    ).select("program", "code")
    legs = flows.get_legs_for_txs(
        ledger, address_index.coded(ledger.linked_outputs), txs
    )
    unlisted_legs = legs.join(
        broadcast_config_table(listed_codes, sized_like=watchlist),
        listed_codes.columns,
        "left_anti",
    )
    asset_legs = _explode_by_asset(
        *prune_tokens_for_outputs(ledger, unlisted_legs)
    ).repartition("tx_id")
    return flows.aggregate_coin_flows(asset_legs, "program", "code", "ident")


def _find_unlisted_treasuries(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return ``program, address`` for unlisted addresses that act as a program's treasury."""
    txs = written(program_tx_ids(ledger, watchlist))
    address_index = AddressIndex.of(ledger.outputs)
    agg_exprs = [
        "bool_or(spends) AS funds",
        "bool_or(receives) AS paid",
        "int(max(net) > 0) AS gains",
    ]
    has_other_net_recipient = F.sum("gains").over(
        Window.partitionBy("tx_id", "program")
    ) > F.col("gains")
    candidates = (
        _compute_unlisted_net_flows(ledger, address_index, watchlist, txs)
        .groupBy("tx_id", "program", "code")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("pays_out", F.col("funds") & has_other_net_recipient)
        .filter("paid")
        .groupBy("program", "code")
        .agg(F.expr("count(*) AS shared_txs"), F.expr("count_if(pays_out) AS funded"))
        .filter(f"funded >= {MIN_FUNDED_PAYOUTS}")
    )
    with_tx_counts = candidates.join(txs.groupBy("program").count(), "program")
    treasuries = written(with_tx_counts.filter(f"shared_txs >= {MIN_TX_SHARE} * count"))
    return address_index.entries.join(
        broadcast_config_table(treasuries), "code"
    ).select("program", "address")


def _find_outflows(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Return ``tx_id, address, ident`` for net outflows from the addresses in ``outputs``.

    A null ``ident`` denotes coin. Coin outflows that do not exceed the tx fee are not payments and
    are excluded.
    """
    net_flows = flows.aggregate_coin_flows(
        flows.build_legs(ledger, _explode_by_asset(ledger, outputs)), "address", "ident"
    )
    outflows = net_flows.filter("net < 0").join(ledger.txs, "tx_id")
    return outflows.filter("ident IS NOT NULL OR -net > fee").select(
        "tx_id", "address", "ident"
    )


def _summarize_payment_patterns(outflows: DataFrame) -> DataFrame:
    """Count paying txs per address, with the shares that send coin and its most frequent token."""
    payment_counts = outflows.groupBy("address").agg(
        F.expr("count(DISTINCT tx_id) AS paying_txs"),
        F.expr("count_if(ident IS NULL) AS coin_txs"),
    )
    frequency_window = Window.partitionBy("address").orderBy(
        F.desc("token_txs"), "ident"
    )
    top_tokens = (
        outflows.filter("ident IS NOT NULL")
        .groupBy("address", "ident")
        .agg(F.expr("count(*) AS token_txs"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place = 1")
    )
    return payment_counts.join(top_tokens, "address", "left").selectExpr(
        "address",
        "paying_txs",
        "coin_txs / paying_txs AS coin_share",
        "coalesce(token_txs, 0) / paying_txs AS token_share",
        f"if(token_txs >= {USUAL_SHARE} * paying_txs, ident, NULL) AS ident",
    )


def propose_rules(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Propose one rule per program and paying address, with supporting statistics.

    Only the watchlist's programs and addresses are used; its roles are ignored. Listed addresses
    with no outgoing payments produce no proposal.
    """
    listed_addresses = watchlist.selectExpr(
        "program", "address", "true AS listed"
    ).distinct()
    inferred_addresses = _find_unlisted_treasuries(ledger, watchlist).withColumn(
        "listed", F.lit(False)
    )
    program_addresses = written(listed_addresses.unionByName(inferred_addresses))
    outputs = ledger.outputs.join(
        broadcast_config_table(program_addresses), "address", "left_semi"
    )
    payment_patterns = _summarize_payment_patterns(
        checkpoint(_find_outflows(ledger, outputs))
    )
    enriched = program_addresses.join(payment_patterns, "address").join(
        get_token_names(ledger), "ident", "left"
    )
    return enriched.selectExpr(
        "program",
        "address",
        "listed",
        "if(ident IS NULL, 'coin', 'token') AS role",
        f"""CASE WHEN ident IS NULL THEN 'net_coin'
                 WHEN coin_share >= {USUAL_SHARE} THEN 'coin_and_tokens'
                 ELSE 'largest_token' END AS measure""",
        "ident AS asset_ident",
        "policy_hex",
        "name_hex",
        "paying_txs",
        "coin_share",
        "token_share",
    )


def compare_with_rules(proposals: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``verdict``: ``new`` for a program without rules, else ``confirmed`` or ``differs``."""
    existing_rules = rules.groupBy("program").agg(
        F.expr("collect_list(struct(measure, asset_ident)) AS written")
    )
    verdict_sql = """CASE WHEN written IS NULL THEN 'new'
                      WHEN array_contains(written, struct(measure, asset_ident)) THEN 'confirmed'
                      ELSE 'differs' END AS verdict"""
    with_rules = proposals.join(
        broadcast_config_table(existing_rules), "program", "left"
    )
    return with_rules.selectExpr(*proposals.columns, verdict_sql)
