"""USD valuation of rewards at the time of receipt."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import safe_divide, to_whole_coins, to_whole_tokens
from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.prices import (
    COIN_SYMBOL,
    get_block_prices,
    get_coin_prices,
    with_quote,
)
from chaintally.operators.programs import (
    COIN_AIRDROP,
    only,
    payouts,
    compute_program_activity,
    get_rule,
    watched_outputs,
)
from chaintally.plans.rewards.measures import compute_exact_measures
from chaintally.sources.csv_files import save_partitioned_report
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger


def value_coin_airdrops(
    ledger: Ledger,
    wallets: DataFrame,
    watchlist: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Value each coin airdrop in USD and in the program's token. Missing prices yield nulls."""
    token_symbol = get_rule(rules, COIN_AIRDROP, "coin").select("price_symbol").scalar()
    block_prices = get_block_prices(
        ledger, prices, {"coin_usd": F.lit(COIN_SYMBOL), "own_usd": token_symbol}
    )
    return (
        payouts(ledger, wallets, only(watchlist, COIN_AIRDROP))
        .join(block_prices, "block_id")
        .withColumn("ada_amount", to_whole_coins("amount"))
        .withColumn("usd_value", F.expr("double(ada_amount) * coin_usd"))
        .withColumn("token_value", safe_divide("usd_value", "own_usd"))
        .select(
            "wallet",
            "txid",
            "tx_time",
            "ada_amount",
            "coin_usd",
            "usd_value",
            "token_value",
        )
    )


def value_token_rewards(
    ledger: Ledger,
    wallets: DataFrame,
    watchlist: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Value each net inflow of a rule's reward token in USD, with the age of the quote used."""
    token_rules = broadcast_config_table(rules.filter("asset_ident IS NOT NULL"))
    matches = (
        watched_outputs(
            ledger, watchlist.join(token_rules, ["program", "role"], "left_semi")
        )
        .select("tx_id", "program", "role")
        .distinct()
    )
    gains = compute_exact_measures(ledger, wallets, matches, token_rules).filter(
        "reward_net > 0"
    )
    key_cols = ["wallet", "program", "role", "txid"]
    rewards = ledger.with_time(gains.join(token_rules, ["program", "role"])).select(
        *key_cols,
        "tx_time",
        to_whole_tokens("reward_net", "decimals").alias("token_amount"),
        F.expr("price_symbol AS symbol"),
    )
    return with_quote(rewards, prices).selectExpr(
        *key_cols,
        "tx_time",
        "token_amount",
        "usd AS token_usd",
        "bigint(tx_time - quote_time) AS quote_age_seconds",
        "double(token_amount) * usd AS usd_value",
    )


def compute_yearly_income(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, prices: DataFrame
) -> DataFrame:
    """Sum coin rewards per wallet and year. A tx matching several programs is counted once."""
    return (
        compute_program_activity(ledger, wallets, watchlist)
        .filter("net > 0")
        .join(get_coin_prices(ledger, prices), "block_id")
        .withColumns({"year": F.year("tx_time"), "coins": to_whole_coins("net")})
        .groupBy("wallet", "year")
        .agg(
            F.expr("count(*) AS rewards"),
            F.expr("sum(coins) AS ada_amount"),
            F.expr("coalesce(sum(double(coins) * coin_usd), 0) AS usd_income"),
            F.expr("count_if(coin_usd IS NULL) AS unpriced"),
        )
    )


def write_income_statements(
    inputs: Inputs, output: str, year: int | None = None
) -> DataFrame:
    """Write a CSV partition for each year in the ledger, or only for ``year``, even if empty.

    Partitions for other years are preserved.
    """
    ledger = inputs.ledger
    years = ledger.blocks.selectExpr("year(tx_time) AS year").distinct()
    if year is not None:
        years = inputs.spark.range(year, year + 1, numPartitions=1).toDF("year")
        ledger = ledger.during(datetime(year, 1, 1), datetime(year + 1, 1, 1))
    income = compute_yearly_income(
        ledger, inputs.required_wallets, inputs.watchlist, inputs.prices
    )
    return save_partitioned_report(
        years, income, output, "reward_income", ["wallet"], keep_others=True
    )
