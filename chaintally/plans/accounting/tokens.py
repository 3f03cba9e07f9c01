"""Token flows and holdings. Quantities stay in base units and are never summed across tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE, safe_divide
from chaintally.operators import flows
from chaintally.operators.joins import lookup
from chaintally.operators.tokens import mint_route, get_token_names
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint


def compute_net_token_flows(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return the net flow per wallet, token and tx, excluding tokens fully returned as change."""
    outputs = flows.wallet_outputs(ledger, wallets).join(ledger.tokens, "output_id")
    legs = flows.build_legs(ledger, outputs.withColumn("value", F.col("quantity")))
    net_flows = flows.aggregate_coin_flows(legs, "wallet", "ident").filter("net != 0")
    return net_flows.select("wallet", "tx_id", "ident", "received", "spent", "net")


def compute_holdings(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return the tokens in each wallet's unspent outputs and its ``share`` of the ledger total."""
    holdings = checkpoint(
        flows.unspent(ledger, flows.tag_wallet_outputs(ledger.outputs, wallets))
        .join(ledger.tokens, "output_id")
        .groupBy("wallet", "ident")
        .agg(
            F.expr(f"CAST(sum(quantity) AS {BASE_UNITS_TYPE}) AS quantity"),
            F.expr("count(*) AS outputs"),
        )
        .filter("quantity > 0")
    )
    totals = holdings.groupBy("ident").agg(F.expr("sum(quantity) AS all_held"))
    enriched_holdings = lookup(
        holdings.filter("wallet IS NOT NULL"),
        totals.join(get_token_names(ledger), "ident", "left"),
        "ident",
        spread_by="wallet",
    )
    return enriched_holdings.withColumn(
        "share", safe_divide("quantity", "all_held")
    ).select(
        "wallet", "ident", "policy_hex", "name_hex", "quantity", "outputs", "share"
    )


def get_received_tokens(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return each token paid to a wallet, its name, and whether :func:`mint_route` matches it."""
    token_metadata = get_token_names(ledger).join(mint_route(ledger), "ident", "full")
    tokens = lookup(
        ledger.tokens, token_metadata, "ident", "left", spread_by="output_id"
    )
    return tokens.join(flows.wallet_outputs(ledger, wallets), "output_id").selectExpr(
        "output_id",
        "ident",
        "wallet",
        "tx_id",
        "quantity",
        "policy_hex",
        "name_hex",
        "mint_route_ident",
        """CASE WHEN mint_route_ident IS NULL THEN 'lost'
                WHEN mint_route_ident = ident THEN 'same'
                ELSE 'misnamed' END AS mint_route""",
    )
