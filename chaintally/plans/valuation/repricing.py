"""Book coin rewards at the price known on receipt, and restate them as quotes are updated.

Quotes can arrive late or be corrected, so the USD value a wallet owner saw at the time is not
always the one to file. The store keeps both prices and records every restatement in a change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.functions.amounts import to_whole_coins
from chaintally.operators.prices import with_coin_price
from chaintally.operators.programs import compute_program_activity
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, materialize_with_metric
from chaintally.sources.tables import AppendTable, KeyedTable

_REWARD_KEY = ["wallet", "txid"]
_REWARDS_SCHEMA = (
    "wallet string, txid string, tx_time timestamp_ntz, ada_amount decimal(38,6), "
    "booked_price decimal(18,8), final_price decimal(18,8), "
    "usd_value double, adjustment_usd double, status string"
)
_CHANGES_SCHEMA = f"restatement int, {_REWARDS_SCHEMA}, previous_price decimal(18,8)"
_RESTATEMENT_PREFIX = "restatement-"


def _with_valuation(rewards: DataFrame) -> DataFrame:
    """Add the USD value, adjustment and status columns. The adjustment treats a null price as 0."""
    price_delta_expr = "coalesce(final_price, 0) - coalesce(booked_price, 0)"
    status_expr = """CASE WHEN final_price IS NULL THEN 'unpriced'
                     WHEN booked_price IS NULL THEN 'priced_late'
                     WHEN final_price = booked_price THEN 'unchanged'
                     ELSE 'repriced' END"""
    return rewards.withColumns(
        {
            "usd_value": F.expr("double(ada_amount) * final_price"),
            "adjustment_usd": F.expr(f"double(ada_amount) * ({price_delta_expr})"),
            "status": F.expr(status_expr),
        }
    )


class RewardStore:
    """Coin reward valuations, one row per wallet and program tx, with a change log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rewards = KeyedTable(
            spark, f"{folder}/rewards", _REWARDS_SCHEMA, _REWARD_KEY
        )
        self.changes = AppendTable(spark, f"{folder}/changes", _CHANGES_SCHEMA)

    def book(
        self,
        ledger: Ledger,
        wallets: DataFrame,
        watchlist: DataFrame,
        prices: DataFrame,
    ) -> None:
        """Insert new rewards, pricing each from the quotes received as of its tx time."""
        gains = compute_program_activity(ledger, wallets, watchlist).filter("net > 0")
        gains = gains.select(
            *_REWARD_KEY, "tx_time", to_whole_coins("net").alias("ada_amount")
        )
        new_rewards = gains.join(self.rewards.read(), _REWARD_KEY, "left_anti")
        new_rewards, count = materialize_with_metric(
            checkpoint, new_rewards, "count(*)"
        )
        if count:
            booked = with_coin_price(
                new_rewards, prices, "booked_price", once_received=True
            )
            booked = _with_valuation(
                booked.withColumn("final_price", F.col("booked_price"))
            )
            self.rewards.upsert(
                booked, f"booking-{len(self.rewards.versions.committed)}"
            )

    def restate(self, prices: DataFrame) -> None:
        """Recompute ``final_price`` from all quotes, writing only the changed rows.

        Changes are written to the change log first, then applied atomically. Any batch left pending
        by an interrupted run is replayed beforehand, so no change is lost or logged twice.
        """
        restatement_count = self._apply_last_list()
        stored = self.rewards.read().withColumnRenamed("final_price", "previous_price")
        repriced = with_coin_price(stored, prices, "final_price")
        changed = _with_valuation(
            repriced.filter("final_price IS DISTINCT FROM previous_price")
        )
        changed, count = materialize_with_metric(checkpoint, changed, "count(*)")
        if count:
            change_batch = changed.withColumn(
                "restatement", F.lit(restatement_count + 1)
            )
            self.changes.write(
                change_batch, f"{_RESTATEMENT_PREFIX}{restatement_count + 1}"
            )
            self._apply_last_list()

    def _apply_last_list(self) -> int:
        """Idempotently upsert the latest change batch and return the number of restatements."""
        restatement_count = sum(
            v.label.startswith(_RESTATEMENT_PREFIX)
            for v in self.changes.versions.committed
        )
        if restatement_count:
            self.rewards.upsert(
                self.changes.latest(), f"{_RESTATEMENT_PREFIX}{restatement_count}"
            )
        return restatement_count


def restate_reward_prices(inputs: Inputs, folder: str) -> DataFrame:
    """Book new rewards in ``folder``, restate all for late and corrected quotes, and return them.

    Writes nothing if there are no new rewards or quotes. Rerun to resume after an interruption.
    """
    store = RewardStore(inputs.spark, folder)
    store.book(inputs.ledger, inputs.required_wallets, inputs.watchlist, inputs.prices)
    store.restate(inputs.prices)
    return store.rewards.read()
