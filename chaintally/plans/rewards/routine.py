"""Routine tracker run: refresh all wallet histories, then rebuild the three classic reports."""

from __future__ import annotations

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.programs import only
from chaintally.operators.saved_lines import parse_lines, get_saved_hashes
from chaintally.plans.history.refresh import newest_rows, refresh_history
from chaintally.plans.history.saved import get_latest_saved_lines
from chaintally.plans.rewards.classic import (
    REPORT_FORMATTERS,
    measure_saved_txs,
    save_wallet_report,
)
from chaintally.sources.csv_files import save_report
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import checkpoint
from chaintally.threads import run_concurrently

log = logging.getLogger(__name__)

COUNTS_REPORT = "run_counts"
NEWEST_REPORT = "newest_rows"


def _compute_wallet_counts(
    wallets: DataFrame, added: DataFrame, history: DataFrame, measures: DataFrame
) -> DataFrame:
    """Count the rows added, hashes read and txs matched by each program, per wallet."""
    added_counts = added.groupBy("wallet").agg(F.expr("count(*) AS new_rows"))
    hash_counts = (
        parse_lines(history).groupBy("wallet").agg(F.expr("count(hex) AS hashes_read"))
    )
    match_counts = measures.groupBy("wallet").agg(
        *(
            F.expr(f"count_if(program = '{program}') AS {program}_txs")
            for program in REPORT_FORMATTERS
        )
    )
    joined = wallets.join(added_counts, "wallet", "left").join(
        hash_counts, "wallet", "left"
    )
    return joined.join(match_counts, "wallet", "left").fillna(0)


def _newest(wallets: DataFrame, added: DataFrame, history: DataFrame) -> DataFrame:
    """Return each wallet's five latest added rows, or its latest saved row if none were added."""
    unchanged_wallets = wallets.join(
        added.select("wallet").distinct(), "wallet", "left_anti"
    )
    saved = (
        get_latest_saved_lines(history)
        .filter("block_id IS NOT NULL")
        .join(unchanged_wallets, "wallet")
    )
    saved = saved.selectExpr(
        "wallet", "1 AS position", "tx_hash", "block_id", "saved_time AS timestamp"
    )
    latest_added = newest_rows(added).selectExpr(*saved.columns, "true AS is_new")
    return latest_added.unionByName(saved.withColumn("is_new", F.lit(False)))


def refresh_and_report(
    inputs: Inputs, output: str, run_id: str | None = None
) -> DataFrame:
    """Run both stages and return the reported txs, flagging newly saved ones with ``is_new``.

    Also writes two per-wallet summaries: ``run_counts`` (new rows, hashes read and txs matched)
    and ``newest_rows`` (the five latest new rows, falling back to the latest saved row).

    The reports read from the history folder, so they only see committed writes. Rerunning after a
    failure in either stage produces the same history and reward reports. Reusing the ``run_id``
    also skips a completed refresh, while still counting that refresh's rows as new.
    """
    folder = inputs.history_folder
    wallets = inputs.required_wallets
    run_id = run_id or uuid.uuid4().hex
    if folder.versions.find(run_id) is None:
        refresh_history(inputs, run_id)

    refresh_version = folder.versions.find(run_id)
    history = folder.lines()
    added = folder.added_in(refresh_version)
    measures = checkpoint(
        measure_saved_txs(
            inputs.ledger, wallets, inputs.watchlist, history, *REPORT_FORMATTERS
        )
    )

    def write_report(program: str) -> DataFrame:
        report = save_wallet_report(
            REPORT_FORMATTERS[program](only(measures, program)), output, program
        )
        return report.select(
            "wallet", "txid", "tx_date", F.lit(program).alias("program")
        )

    counts = _compute_wallet_counts(wallets, added, history, measures)
    latest = _newest(wallets, added, history)
    _, _, *program_reports = run_concurrently(
        inputs.spark,
        partial(save_report, counts, output, COUNTS_REPORT, ["wallet"]),
        partial(save_report, latest, output, NEWEST_REPORT, ["wallet", "position"]),
        *(partial(write_report, program) for program in REPORT_FORMATTERS),
    )
    log.info(
        "each wallet's findings are in %s and %s of %s",
        COUNTS_REPORT,
        NEWEST_REPORT,
        output,
    )

    previous_hashes = get_saved_hashes(folder.lines(before=refresh_version))
    return (
        reduce(DataFrame.unionByName, program_reports)
        .join(
            previous_hashes.withColumn("was_saved", F.lit(True)),
            ["wallet", "txid"],
            "left",
        )
        .selectExpr(
            "wallet", "program", "txid", "tx_date", "was_saved IS NULL AS is_new"
        )
    )
