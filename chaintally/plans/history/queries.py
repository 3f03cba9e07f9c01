"""Run the history jobs against a directory of tables. All writes go to scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintally.functions.text import trim_to_null
from chaintally.operators import flows
from chaintally.operators.saved_lines import marks, parse_lines, filter_tracked_lines
from chaintally.plans.history import compaction, lookup, refresh, repair, saved, scan
from chaintally.sources.history_folder import HISTORY_COLUMNS
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path

_QUARTER_ENDS = [
    datetime(2023 + months // 12, months % 12 + 1, 1) for months in range(3, 19, 3)
]
_LOOKUP_REQUESTS = 10


def _open_inputs_with_empty_history(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.in_folder(spark, data_dir).reopened(
        history_path=new_scratch_path(spark, "history")
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each tracked wallet's history, with one row per received output."""
    return scan.save_history(_open_inputs_with_empty_history(spark, data_dir))


def address_history_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a history with one row per wallet and tx, including spend-only txs."""
    inputs = Inputs.in_folder(spark, data_dir)
    return scan.save_complete_history(inputs, new_scratch_path(spark, "history"))


def history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the saved histories and return the appended rows."""
    return refresh.refresh_history(
        saved.create_working_copy(Inputs.in_folder(spark, data_dir))
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each history after six quarterly refreshes, a compaction and a final refresh."""
    inputs = _open_inputs_with_empty_history(spark, data_dir)
    folder = inputs.history_folder
    wallets = inputs.required_wallets
    for quarter_end in _QUARTER_ENDS:
        refresh.refresh_folder(folder, inputs.ledger.during(until=quarter_end), wallets)
    compaction.compact_history(inputs)
    compacted_counts = (
        folder.lines().groupBy("wallet").agg(F.expr("count(*) AS compacted_rows"))
    )
    refresh.refresh_history(inputs)
    final_counts = (
        parse_lines(folder.lines())
        .selectExpr("wallet", "unhex(raw_hash) AS hash")
        .groupBy("wallet")
        .agg(
            F.expr("count(*) AS all_rows"),
            F.expr("count(DISTINCT hash) AS distinct_txs"),
        )
    )
    return (
        final_counts.join(compacted_counts, "wallet", "left")
        .fillna({"compacted_rows": 0})
        .join(folder.marks(), "wallet")
        .withColumn("new_rows", F.expr("all_rows - compacted_rows"))
        .select("wallet", "compacted_rows", "new_rows", "distinct_txs", "mark")
    )


def wallet_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup store and query it for the first ten non-empty address files."""
    inputs = Inputs.in_folder(spark, data_dir)
    store_path = new_scratch_path(spark, "lookup")
    lookup.build_lookup_store(inputs, store_path)
    valid_files = inputs.wallet_files.filter(trim_to_null("content").isNotNull())
    addresses = [
        row.content for row in valid_files.orderBy("file_id").take(_LOOKUP_REQUESTS)
    ]
    return lookup.look_up_wallets(inputs, store_path, addresses)


def history_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's watermarks, new row and tx counts, and refresh action."""
    inputs = Inputs.in_folder(spark, data_dir)
    return refresh.refresh_summary(inputs.ledger, inputs.wallets, inputs.marks)


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows that a refresh would add for each wallet."""
    inputs = Inputs.in_folder(spark, data_dir)
    return refresh.refresh_preview(inputs.ledger, inputs.wallets, inputs.marks)


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a copy of the histories with the ledger and return the inserts, updates and deletes."""
    return repair.repair_history(
        saved.create_working_copy(Inputs.in_folder(spark, data_dir))
    )


def history_table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the saved histories into a deduplicated, typed table and quarantine invalid lines."""
    return saved.import_history(
        Inputs.in_folder(spark, data_dir), new_scratch_path(spark, "import")
    )


def candidate_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved hash as invalid, missing from the ledger, duplicate or valid."""
    inputs = Inputs.in_folder(spark, data_dir)
    return saved.check_hashes(inputs.ledger, inputs.history)


def latest_saved_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved history's watermark and the line that contains it."""
    return saved.get_latest_saved_lines(Inputs.in_folder(spark, data_dir).history)


def history_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved lines back from a history folder and add their parsed fields."""
    lines = saved.create_working_copy(Inputs.in_folder(spark, data_dir)).history
    return parse_lines(lines).select(
        *lines.columns, "tx_hash", "saved_block", "saved_time"
    )


def history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a full scan writes to the history folder."""
    inputs = _open_inputs_with_empty_history(spark, data_dir)
    scan.save_history(inputs)
    return inputs.history.select("wallet", "line")


def wallet_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outputs paid to tracked wallets, including those whose tx has no timestamp."""
    inputs = Inputs.in_folder(spark, data_dir)
    return flows.wallet_outputs(inputs.ledger, inputs.wallets)


def outputs_with_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger output with its tx hash, block and timestamp."""
    ledger = Inputs.in_folder(spark, data_dir).ledger
    timestamped = ledger.with_time(ledger.outputs)
    return timestamped.select(
        "output_id", "address", "value", "txid", "block_id", "tx_time"
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest block id in each saved history."""
    return marks(Inputs.in_folder(spark, data_dir).history)


def after_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows above each wallet's watermark, as a dry run of a refresh."""
    inputs = Inputs.in_folder(spark, data_dir)
    new_rows = refresh.get_rows_above_watermark(
        inputs.ledger, inputs.wallets, inputs.marks
    )
    return new_rows.select(*HISTORY_COLUMNS)


def resolve_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the tx id of each saved line whose hash exists in the ledger."""
    matched = candidate_hashes(spark, data_dir).filter("tx_id IS NOT NULL")
    return matched.select("wallet", "line_no", "tx_hash", "tx_id")


def dedupe_txs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated saved txs of each tracked wallet."""
    inputs = Inputs.in_folder(spark, data_dir)
    return saved.saved_txs(
        inputs.ledger, filter_tracked_lines(inputs.history, inputs.wallets)
    )


def history_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's history with rows numbered newest first, for pagination."""
    inputs = Inputs.in_folder(spark, data_dir)
    return scan.number_newest_first(
        scan.build_received_history(inputs.ledger, inputs.wallets)
    )


def latest_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's latest incoming tx, breaking ties within a block by the smallest hash."""
    inputs = Inputs.in_folder(spark, data_dir)
    latest_first = Window.partitionBy("wallet").orderBy(F.desc("block_id"), "tx_hash")
    history = scan.build_received_history(inputs.ledger, inputs.wallets)
    return (
        history.withColumn("age", F.row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )
