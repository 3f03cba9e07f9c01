"""Valuation queries over a data directory. Any output is written to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans.valuation import fifo, income, portfolio, repricing
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def coin_airdrop_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each coin airdrop in USD and in the program's token at the time of receipt."""
    inputs = Inputs.in_folder(spark, data_dir)
    return income.value_coin_airdrops(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.rules, inputs.prices
    )


def token_reward_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each token reward in USD at the time of receipt, using the token's own decimals."""
    inputs = Inputs.in_folder(spark, data_dir)
    return income.value_token_rewards(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.rules, inputs.prices
    )


def yearly_reward_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin reward income in USD per wallet and year."""
    inputs = Inputs.in_folder(spark, data_dir)
    return income.write_income_statements(inputs, new_scratch_path(spark, "income"))


def reward_price_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin reward's price as known on receipt and after late or corrected quotes."""
    inputs = Inputs.in_folder(spark, data_dir)
    return repricing.restate_reward_prices(
        inputs, new_scratch_path(spark, "reward-book")
    )


def realized_gains_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match coin disposals to acquisitions in FIFO order, with cost basis and proceeds."""
    inputs = Inputs.in_folder(spark, data_dir)
    return fifo.compute_realized_gains(
        inputs.ledger, inputs.wallets, inputs.prices
    ).drop("disposal_day")


def yearly_capital_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum disposal cost basis and proceeds per wallet and year, split into short and long term."""
    inputs = Inputs.in_folder(spark, data_dir)
    return fifo.gains_by_year(
        fifo.compute_realized_gains(inputs.ledger, inputs.wallets, inputs.prices)
    )


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each wallet's coin and reward token holdings in USD as of the latest block."""
    inputs = Inputs.in_folder(spark, data_dir)
    return portfolio.value_holdings(
        inputs.ledger, inputs.wallets, inputs.rules, inputs.prices
    )
