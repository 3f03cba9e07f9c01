"""Evaluate the models on late 2024 from a directory of tables, saving them to scratch storage."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.programs import COIN_AIRDROP, only, payouts
from chaintally.plans.models import churn, forecast, segments, tx_classifier
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def program_tx_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each tx from July 2024 onward is a reward tx, using only its structure."""
    inputs = Inputs.in_folder(spark, data_dir)
    return tx_classifier.classify_txs(
        inputs, new_scratch_path(spark, "model"), datetime(2024, 7, 1)
    )


def participant_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active wallet's probability of no program tx in 90 days from October 1, 2024."""
    inputs = Inputs.in_folder(spark, data_dir)
    return churn.predict_churn(
        inputs, new_scratch_path(spark, "model"), datetime(2024, 10, 1)
    )


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into five segments by activity, spending, program use and volume."""
    inputs = Inputs.in_folder(spark, data_dir)
    features_df = segments.compute_wallet_features(
        inputs.ledger, inputs.wallets, inputs.watchlist
    )
    return segments.segment_wallets(features_df)


def next_airdrop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each wallet's coin airdrop for December 2024 from its airdrop history."""
    inputs = Inputs.in_folder(spark, data_dir)
    airdrops = payouts(
        inputs.ledger, inputs.wallets, only(inputs.watchlist, COIN_AIRDROP)
    )
    return forecast.forecast_month(airdrops, date(2024, 12, 1))
