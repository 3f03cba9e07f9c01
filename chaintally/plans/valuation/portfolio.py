"""USD valuation of wallet holdings as of the latest block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import to_whole_tokens
from chaintally.operators.flows import unspent, wallet_outputs
from chaintally.operators.joins import broadcast_config_table, lookup
from chaintally.operators.prices import COIN_SYMBOL, get_closing_prices
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint


def _get_quoted_tokens(rules: DataFrame) -> DataFrame:
    """Return ``ident, symbol, decimals`` per token, using its first rule by program and role."""
    first_rule = F.expr(
        "min(struct(program, role, price_symbol AS symbol, decimals)) AS terms"
    )
    by_asset = rules.dropna(subset=["asset_ident", "price_symbol"]).groupBy(
        "asset_ident"
    )
    return by_asset.agg(first_rule).selectExpr(
        "asset_ident AS ident", "terms.symbol", "terms.decimals"
    )


def value_holdings(
    ledger: Ledger, wallets: DataFrame, rules: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return holdings per wallet and ``symbol``, priced as of the latest block.

    Tokens are included only if a rule defines their symbol. Symbols with no quote get a null value.
    """
    utxos = checkpoint(unspent(ledger, wallet_outputs(ledger, wallets)))
    coin_holdings = utxos.selectExpr(
        "wallet", f"'{COIN_SYMBOL}' AS symbol", "value AS quantity"
    )
    tokens = ledger.tokens.join(
        broadcast_config_table(_get_quoted_tokens(rules)), "ident"
    )
    balances = (
        coin_holdings.unionByName(
            utxos.join(tokens, "output_id"), allowMissingColumns=True
        )
        .groupBy("wallet", "symbol")
        .agg(F.sum(to_whole_tokens("quantity", "decimals")).alias("amount"))
        .filter("amount > 0")
    )
    closing_prices = get_closing_prices(ledger, prices)
    priced = lookup(
        checkpoint(balances), closing_prices, "symbol", "left", spread_by="wallet"
    )
    return priced.selectExpr(
        *balances.columns, "usd", "double(amount) * usd AS usd_value"
    )
