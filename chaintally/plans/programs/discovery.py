"""Detect candidate reward programs that are not yet on the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators.flows import spends
from chaintally.operators.months import with_month
from chaintally.operators.programs import flag_listed
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint


def find_batch_payments(ledger: Ledger, min_recipients: int) -> DataFrame:
    """Return ``tx_id, address, recipient`` for each recipient of a batch payment.

    A batch payment is funded by a single address that receives change and pays at least
    ``min_recipients`` other addresses.
    """
    payees = (
        ledger.outputs.selectExpr("tx_id", "address AS recipient")
        .repartition("tx_id")
        .distinct()
        .withColumn("payees", F.count("*").over(Window.partitionBy("tx_id")))
        .filter(f"payees > {min_recipients}")
    )
    single_funder_txs = (
        spends(ledger, ledger.outputs)
        .groupBy("tx_id")
        .agg(F.expr("min(address) AS address"), F.expr("max(address) AS other"))
        .filter("address = other")
    )
    has_change_output = F.expr("bool_or(recipient = address)").over(
        Window.partitionBy("tx_id")
    )
    return (
        payees.join(single_funder_txs, "tx_id")
        .withColumn("keeps_change", has_change_output)
        .filter("keeps_change AND recipient != address")
        .select("tx_id", "address", "recipient")
    )


def find_likely_distributors(
    ledger: Ledger, watchlist: DataFrame, min_recipients: int = 4, min_months: int = 3
) -> DataFrame:
    """Find unlisted addresses that send batch payments in at least ``min_months`` distinct months.

    Repeat recipients (``repeat_share``) and a fixed day of the month (``usual_day_share``)
    distinguish reward programs from exchange withdrawals.
    """
    unlisted_payments = flag_listed(
        find_batch_payments(ledger, min_recipients), watchlist
    ).filter("NOT listed")
    payments = checkpoint(
        with_month(ledger.with_time(unlisted_payments)).selectExpr(
            "address", "recipient", "tx_id", "month_no", "day(tx_time) AS day"
        )
    )
    schedule_stats = (
        payments.groupBy("address", "month_no", "day")
        .agg(F.expr("count(DISTINCT tx_id) AS batches"))
        .withColumn(
            "on_day", F.sum("batches").over(Window.partitionBy("address", "day"))
        )
        .groupBy("address")
        .agg(
            F.expr("sum(batches) AS batches"),
            F.expr("count(DISTINCT month_no) AS months"),
            F.expr("min(struct(-on_day, day)).day AS usual_day"),
            F.expr("max(on_day) / sum(batches) AS usual_day_share"),
        )
        .filter(f"months >= {min_months}")
    )
    recipient_stats = (
        payments.groupBy("address", "recipient")
        .agg(F.expr("min(month_no) < max(month_no) AS paid_again"))
        .groupBy("address")
        .agg(
            F.expr("count(*) AS recipients"),
            F.expr("avg(int(paid_again)) AS repeat_share"),
        )
    )
    return schedule_stats.join(recipient_stats, "address").select(
        "address",
        "batches",
        "months",
        "recipients",
        "repeat_share",
        "usual_day",
        "usual_day_share",
    )
