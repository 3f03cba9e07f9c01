"""Run the accounting jobs on a directory of tables. Any output is written to scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans.accounting import coin, counterparties, tokens
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def net_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin received, spent and net per address and tx for the whole ledger."""
    return coin.net_coin_by_address(Inputs.in_folder(spark, data_dir).ledger)


def wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's coin balance at the end of the 2023 tax year."""
    inputs = Inputs.in_folder(spark, data_dir)
    return coin.compute_balances_as_of(
        inputs.ledger, inputs.wallets, datetime(2024, 1, 1)
    )


def wallet_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's txs in order, with net coin, programs involved and a running balance."""
    return coin.write_statements(
        Inputs.in_folder(spark, data_dir), new_scratch_path(spark, "statements")
    )


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly inflow, outflow and closing balance per wallet, including inactive months."""
    inputs = Inputs.in_folder(spark, data_dir)
    return coin.compute_monthly_balances(inputs.ledger, inputs.wallets)


def reward_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's yearly coin rewards relative to its average balance."""
    inputs = Inputs.in_folder(spark, data_dir)
    return coin.compute_yearly_yield(inputs.ledger, inputs.wallets, inputs.watchlist)


def wallet_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fees each wallet paid per month, and the portion spent on claims and votes."""
    inputs = Inputs.in_folder(spark, data_dir)
    return coin.compute_monthly_fees(inputs.ledger, inputs.wallets, inputs.watchlist)


def wallet_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five addresses that each wallet most often receives from and pays to."""
    inputs = Inputs.in_folder(spark, data_dir)
    return counterparties.find_top_counterparties(
        inputs.ledger, inputs.wallets, inputs.watchlist
    )


def net_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow per wallet, token and tx."""
    inputs = Inputs.in_folder(spark, data_dir)
    return tokens.compute_net_token_flows(inputs.ledger, inputs.wallets)


def token_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's current token holdings, with names and its share of the total held."""
    inputs = Inputs.in_folder(spark, data_dir)
    return tokens.compute_holdings(inputs.ledger, inputs.wallets)


def token_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of received tokens, flagging those the classic metric drops or misnames."""
    inputs = Inputs.in_folder(spark, data_dir)
    return tokens.get_received_tokens(inputs.ledger, inputs.wallets)
