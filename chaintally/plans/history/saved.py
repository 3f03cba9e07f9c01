"""Inspect saved histories and migrate them to a history folder or typed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.text import trim_to_null
from chaintally.operators.joins import lookup
from chaintally.operators.saved_lines import HEADER, parse_lines, get_saved_hashes
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import new_scratch_path
from chaintally.sources.tables import KeyedTable
from chaintally.sources.text_files import read_history_files

_TYPED_HISTORY_SCHEMA = "wallet string, tx_hash string, block_id bigint, timestamp timestamp_ntz, line_count bigint"
_QUARANTINE_SCHEMA = "wallet string, line_no bigint, line string, reason string"


def adopt_history_files(inputs: Inputs, files: str, addresses: str) -> DataFrame:
    """Initialise the history folder from per-wallet history files, each next to its address file."""
    inputs.history_folder.adopt(read_history_files(inputs.spark, files, addresses))
    return inputs.history


def create_working_copy(inputs: Inputs) -> Inputs:
    """Return the inputs with the history copied to a scratch folder, for a dry run of a job."""
    working_copy = inputs.reopened(
        history_path=new_scratch_path(inputs.spark, "history")
    )
    working_copy.history_folder.adopt(inputs.history)
    return working_copy


def saved_txs(ledger: Ledger, history: DataFrame) -> DataFrame:
    """Return distinct ``wallet, txid, tx_id`` rows for saved hashes that exist in the ledger."""
    saved_hashes = get_saved_hashes(history)
    ledger_tx_ids = ledger.tx_ids_near(saved_hashes.select("txid"))
    return saved_hashes.join(ledger_tx_ids, "txid").select("wallet", "txid", "tx_id")


def check_hashes(ledger: Ledger, history: DataFrame) -> DataFrame:
    """Return each non-empty line's hash with its ``status``: invalid, unknown, repeat or ok."""
    lines = parse_lines(history.filter("line != ''"))
    ledger_tx_ids = ledger.tx_ids_near(lines.select("hex")).withColumnRenamed(
        "txid", "hex"
    )
    first_seen = (
        lines.filter("hex IS NOT NULL")
        .groupBy("wallet", "hex")
        .agg(F.expr("min(line_no) AS first_line"))
        .join(ledger_tx_ids, "hex")
    )
    enriched = lookup(lines, first_seen, ["wallet", "hex"], "left", spread_by="line_no")
    return enriched.selectExpr(
        "wallet",
        "line_no",
        "raw_hash AS raw",
        "hex AS tx_hash",
        "tx_id",
        """CASE WHEN hex IS NULL THEN 'invalid'
                WHEN tx_id IS NULL THEN 'unknown'
                WHEN line_no > first_line THEN 'repeat'
                ELSE 'ok' END AS status""",
    )


def get_latest_saved_lines(history: DataFrame) -> DataFrame:
    """Return each history's watermark and the raw fields of the first line that contains it."""
    line_struct = (
        "struct(mark_block, ~line_no AS earliness, line_no, raw_hash, raw_time)"
    )
    latest = (
        parse_lines(history)
        .groupBy("wallet")
        .agg(F.expr(f"max(if(mark_block IS NULL, NULL, {line_struct})) AS latest"))
    )
    return latest.selectExpr(
        "wallet",
        "latest.mark_block AS block_id",
        "latest.line_no AS line_no",
        "latest.raw_hash AS tx_hash",
        "latest.raw_time AS saved_time",
    )


def import_history(inputs: Inputs, output: str) -> DataFrame:
    """Upsert the saved lines into a typed table keyed by wallet and hash, and return the table.

    Lines are deduplicated by key, keeping the block and timestamp of the last occurrence. Blank
    lines and headers are skipped; other invalid lines go to ``<output>/quarantine`` with a reason.
    Both tables are keyed, so the import is idempotent.
    """
    lines = parse_lines(inputs.history).selectExpr(
        "*",
        """CASE WHEN tx_hash IS NULL THEN 'bad_hash'
                WHEN saved_block IS NULL THEN 'bad_block_id'
                WHEN saved_time IS NULL THEN 'bad_time' END AS reason""",
    )
    is_header = F.substring_index("line", ",", 3) == HEADER
    invalid_lines = lines.filter("reason IS NOT NULL").filter(
        trim_to_null("line").isNotNull() & ~is_header
    )
    valid_records = (
        lines.filter("reason IS NULL")
        .groupBy("wallet", "tx_hash")
        .agg(
            F.expr("max_by(saved_block, line_no) AS block_id"),
            F.expr("max_by(saved_time, line_no) AS timestamp"),
            F.expr("count(*) AS line_count"),
        )
    )
    spark = inputs.spark
    label = f"import-{uuid.uuid4().hex}"
    KeyedTable(
        spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, ["wallet", "line_no"]
    ).upsert(invalid_lines, label)
    table = KeyedTable(
        spark, f"{output}/history", _TYPED_HISTORY_SCHEMA, ["wallet", "tx_hash"]
    )
    table.upsert(valid_records, label)
    return table.read()
