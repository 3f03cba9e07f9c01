"""Restate stored payouts when the watchlist changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.programs import payouts
from chaintally.plans.maintenance.payout_tables import PAYOUT_KEY, PAYOUT_SCHEMA
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint
from chaintally.sources.tables import AppendTable, KeyedTable


class PayoutStore:
    """Storage for payouts, their change log and the watchlist used to compute them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.payouts = KeyedTable(spark, f"{folder}/payouts", PAYOUT_SCHEMA, PAYOUT_KEY)
        self.changes = AppendTable(
            spark, f"{folder}/changes", f"{PAYOUT_SCHEMA}, change string"
        )
        self.watchlist = AppendTable(
            spark, f"{folder}/watchlist", "program string, address string"
        )

    def restate(
        self, ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, edition: str
    ) -> DataFrame:
        """Restate the payouts for a new watchlist version and return those added or withdrawn.

        Only programs whose addresses differ from the stored version are recomputed, and only
        changed rows are written. The first version inserts all payouts. The watchlist is written
        last, so retrying an interrupted call completes the work.
        """
        entries = watchlist.select("program", "address").distinct()
        entry_counts = (
            entries.unionByName(self.watchlist.read())
            .groupBy("program", "address")
            .count()
        )
        changed_programs = broadcast_config_table(
            checkpoint(entry_counts.filter("count = 1").select("program").distinct())
        )

        def filter_to_changed(df: DataFrame) -> DataFrame:
            return df.join(changed_programs, "program", "left_semi")

        def nest_values(df: DataFrame, alias: str) -> DataFrame:
            return df.selectExpr(*PAYOUT_KEY, f"struct(tx_time, amount) AS {alias}")

        old = nest_values(self.payouts.read(filter_to_changed), "old")
        new = nest_values(payouts(ledger, wallets, filter_to_changed(entries)), "new")
        differences = old.join(new, PAYOUT_KEY, "full").filter(
            "old IS NULL OR new IS NULL"
        )
        changes = differences.selectExpr(
            *PAYOUT_KEY,
            "coalesce(new.tx_time, old.tx_time) AS tx_time",
            "coalesce(new.amount, old.amount) AS amount",
            "if(old IS NULL, 'added', 'withdrawn') AS change",
        )
        changes = self.changes.write(changes, edition)
        self.payouts.upsert(changes, edition, delete_when="change = 'withdrawn'")
        self.watchlist.write(entries, edition, replace=True)
        return changes.select(*PAYOUT_KEY, "change", "amount")


def restate_payouts(inputs: Inputs, folder: str, edition: str) -> DataFrame:
    """Restate the payouts in ``folder`` using the current watchlist and return the changes."""
    store = PayoutStore(inputs.spark, folder)
    return store.restate(
        inputs.ledger, inputs.required_wallets, inputs.watchlist, edition
    )
