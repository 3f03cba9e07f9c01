"""Tests that small batches scan only a fraction of a large table without missing any rows."""

from __future__ import annotations

import pytest

from chaintally import Ledger
from chaintally.operators import ranges
from chaintally.operators.increments import prune_ledger_for_txs, fetch_source_outputs
from chaintally.sources import scratch, tables
from chaintally.sources.files import exists
from chaintally.sources.tables import AppendTable, KeyedTable
from tests.support import count_result_and_scanned_rows, collect_sorted

ROWS = 400_000
SCATTERED_IDS_FILTER = "id IN (7, 200003, 399999)"


@pytest.fixture(autouse=True)
def small_tables_count_as_large(monkeypatch):
    monkeypatch.setattr(ranges, "BYTES_PER_RANGE", 1000)


def test_scattered_outpoint_lookup_avoids_full_scan(spark, tmp_path):
    df = spark.range(ROWS).selectExpr(
        "id", "id div 2 AS tx_id", "int(id % 2) AS out_index"
    )
    table = KeyedTable(
        spark, str(tmp_path), "tx_id bigint, out_index int", ["tx_id", "out_index"]
    )
    table.upsert(df.repartition(2), "load")
    table.upsert(df.filter("id = 7"), "spend", delete_when="true")
    result_count, scanned_count = count_result_and_scanned_rows(
        table.look_up(df.filter(SCATTERED_IDS_FILTER), 3)
    )
    assert result_count == 2 and 0 < scanned_count < ROWS / 20


def test_hash_lookup_avoids_full_scan_with_skewed_wallet(spark, tmp_path):
    wallet_expr = "if(id < 300000, 'exchange', string(id % 500)) AS wallet"
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        "id", wallet_expr, "hex(id) AS tx_hash"
    )
    key_columns = ["wallet", "tx_hash"]
    table = AppendTable(
        spark, str(tmp_path), "wallet string, tx_hash string", key_columns
    )
    table.write(df, "load")
    result_count, scanned_count = count_result_and_scanned_rows(
        table.look_up(df.filter(SCATTERED_IDS_FILTER), 3)
    )
    assert result_count == 3 and 0 < scanned_count < ROWS / 20


def test_fetching_old_source_output_avoids_full_scan(spark, tmp_path):
    outputs_df = spark.range(ROWS, numPartitions=1).selectExpr("id", "id AS tx_id")
    outputs_df.write.parquet(str(tmp_path / "tx_out"))
    ledger = Ledger(lambda table: spark.read.parquet(str(tmp_path / table)))
    source_ids_df = outputs_df.filter(SCATTERED_IDS_FILTER).select("tx_id")
    result_count, scanned_count = count_result_and_scanned_rows(
        fetch_source_outputs(ledger, source_ids_df, 3)
    )
    assert result_count == 3 and 0 < scanned_count < ROWS / 5


def test_ranges_cover_all_ids_when_range_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MOST_RANGES", 5)
    ids_df = spark.range(-300, 300).selectExpr("id * id * id * 300000000000 AS id")
    id_ranges = ranges.IdRanges.of(ids_df, "id", spark.range(10**6))
    assert (
        len(id_ranges.bounds) == 5
        and ids_df.filter(id_ranges.covers("id")).count() == 600
    )


def test_dense_ids_and_outlier_get_separate_ranges(spark):
    ids_df = spark.range(50_000).selectExpr(
        "if(id = 0, 7, 1000000000 + id * 1000) AS id"
    )
    id_ranges = ranges.IdRanges.of(ids_df, "id", spark.range(10**6))
    assert id_ranges.bounds == [(7, 7), (1_000_001_000, 1_049_999_000)]


def test_large_batch_does_not_materialize_older_outputs(worked, as_if_large, plan_of):
    pruned_ledger = prune_ledger_for_txs(
        worked.ledger, worked.ledger.table("tx").filter("id IN (5, 6)")
    )
    assert plan_of(pruned_ledger.outputs).count("tx_out.parquet") == 2
    assert {row.tx_id for row in pruned_ledger.outputs.collect()} == {1, 4, 5, 6}


def test_compaction_skips_old_versions_and_preserves_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 4)
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", "id bigint", ["id"])
    append_table = AppendTable(spark, f"{tmp_path}/appended", "id bigint")
    keys = [0, 1, 2, 3, 4, 0, 6]
    for batch_id, key in enumerate(keys):
        batch_df = spark.range(key, key + 1, numPartitions=1)
        keyed_table.upsert(
            batch_df, f"load-{batch_id}", delete_when=str(key != batch_id)
        )
        append_table.write(batch_df, f"load-{batch_id}")
    reopened = KeyedTable(spark, f"{tmp_path}/keyed", "id bigint", ["id"])
    older, newer = reopened.versions.current()
    assert older.first < older.number < newer.first < newer.number
    assert collect_sorted(reopened.read()) == [(key,) for key in keys if key]
    assert collect_sorted(append_table.read()) == [(key,) for key in sorted(keys)]
    assert len(append_table.versions.current()) == 2 and collect_sorted(
        append_table.latest()
    ) == [(6,)]


def test_scratch_scope_deletes_tables_on_exit(spark):
    with scratch.scratch_scope():
        scratch_file = scratch.written(spark.range(3)).inputFiles()[0]
    assert not exists(spark, scratch_file)
